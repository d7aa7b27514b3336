"""Labels, colours, statuses and cell text, as Spark Columns."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.dates import ColumnOrName, _col

# Display constants of the exported sheets.
EMPTY_FILL = "E0E0E0"  # fill of a calendar cell or legend entry without a colour
CLEARED = "Cleared"
NOT_CLEARED = "Not Cleared"
CLEARED_FILL, CLEARED_FONT = "00FF00", "000000"  # green cell, black text
NOT_CLEARED_FILL, NOT_CLEARED_FONT = "FF0000", "FFFFFF"  # red cell, white text
EMPTY_CROP = "N/A"  # legend name shown for an empty crop name
TOTAL_LABEL = "Total"

# The four actions the calendar and stage reports understand, compared exactly.
NURSERY, PLANTING, HARVESTING, UPROOTING = "NURSERY", "PLANTING", "HARVESTING", "UPROOTING"
STANDARD_ACTIONS = (NURSERY, PLANTING, HARVESTING, UPROOTING)


def block_label(block_name: ColumnOrName = "block_name", partition_name: ColumnOrName = "partition_name") -> Column:
    """Block name, a space and partition name; NULL when either is NULL."""
    return F.concat(_col(block_name), F.lit(" "), _col(partition_name))


def fill_color(color: ColumnOrName = "color_code") -> Column:
    """Colour without any ``#``; the empty fill when NULL or empty. Other text passes through."""
    c = _col(color)
    return F.coalesce(F.translate(F.nullif(c, F.lit("")), "#", ""), F.lit(EMPTY_FILL))


def cell_text(action: ColumnOrName = "action_type", crop: ColumnOrName = "crop") -> Column:
    """``P-`` or ``U-`` plus the crop's first character (if any) for plantings and uprootings."""
    a, first = _col(action), F.coalesce(F.substring(_col(crop), 1, 1), F.lit(""))
    return (
        F.when(a == PLANTING, F.concat(F.lit("P-"), first))
        .when(a == UPROOTING, F.concat(F.lit("U-"), first))
    )


def cell_yield(action: ColumnOrName = "action_type", total: ColumnOrName = "total_yield") -> Column:
    """The summed yield for harvest cells, else NULL."""
    return F.when(_col(action) == HARVESTING, _col(total))


def clearance_status(flag: ColumnOrName = "ready_for_planting") -> Column:
    """``Cleared`` when the readiness flag is 1; otherwise, NULL included, ``Not Cleared``."""
    return F.when(_col(flag) == 1, F.lit(CLEARED)).otherwise(F.lit(NOT_CLEARED))


def status_fill(status: ColumnOrName = "status") -> Column:
    return F.when(_col(status) == NOT_CLEARED, F.lit(NOT_CLEARED_FILL)).otherwise(F.lit(CLEARED_FILL))


def status_font(status: ColumnOrName = "status") -> Column:
    return F.when(_col(status) == NOT_CLEARED, F.lit(NOT_CLEARED_FONT)).otherwise(F.lit(CLEARED_FONT))


def crop_or_placeholder(crop: ColumnOrName = "crop") -> Column:
    """An empty crop name shown as ``N/A``; NULL stays NULL."""
    c = _col(crop)
    return F.when(c == "", F.lit(EMPTY_CROP)).otherwise(c)


def shown_value(text: ColumnOrName = "cell_text", amount: ColumnOrName = "cell_yield") -> Column:
    """What a calendar cell displays: its text, else its yield with two decimals, else NULL."""
    return F.coalesce(_col(text), _col(amount).cast("decimal(28,2)").cast("string"))


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key of a crop name: Unicode NFC, outer white space removed, inner runs of
    white space made one space, lower-cased with full Unicode rules."""
    return names.map(lambda s: None if not isinstance(s, str) else " ".join(unicodedata.normalize("NFC", s).split()).lower())
