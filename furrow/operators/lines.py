"""Line-level operators: de-duplication and date parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.dates import calendar_week, calendar_year, month_name


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line id. Re-delivered copies are equal in every column, so removing equal
    rows leaves each line once.

    ``distinct`` over the selected columns runs as a hash aggregate (copies are dropped map-side
    and the shuffle is spread evenly, since a line has at most a few copies); de-duplicating by
    key alone would need a sort-based ``first`` per column.
    """
    return lines.distinct()


def with_date_parts(df: DataFrame, column: str = "start_date") -> DataFrame:
    """Add ``week`` (Monday-first, 0 to 53), ``year``, ``month`` and ``month_name``."""
    d = F.col(column)
    return (
        df.withColumn("week", calendar_week(d))
        .withColumn("year", calendar_year(d))
        .withColumn("month", F.month(d))
        .withColumn("month_name", month_name(d))
    )
