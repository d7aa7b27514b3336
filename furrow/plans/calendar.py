"""The activity calendar and everything derived from it.

The calendar covers live lines dated from 1 January of the report year on (no upper bound, so
planned work of later years shows too), except NULL and ``NURSERY`` actions. Each label gets one
row per week column of every year that holds activity; a cell shows the group that wins it.

Because groups of one cell overwrite each other and weeks 0 and 53 of a 52-week year have no
column, the calendar's weekly totals are the harvest *displayed*, not the harvest recorded:
``weekly_activity`` and ``harvest_by_crop_week`` keep every line, and
``calendar_reconciliation`` explains the difference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.dates import as_of_column, calendar_year, on_grid, weeks_in_year
from furrow.functions.labels import HARVESTING, NURSERY, TOTAL_LABEL, cell_text, cell_yield, fill_color, shown_value
from furrow.operators import calendar as cal
from furrow.operators.filters import exclude_actions, filter_active, filter_from_year_start
from furrow.operators.joins import cycle_dimension
from furrow.operators.lines import distinct_lines, with_date_parts


def calendar_line_filter(tables, as_of=None, *more) -> DataFrame:
    """Live lines from the report year's 1 January on, without NULL or ``NURSERY`` actions.

    ``more`` are further columns to keep.
    """
    lines = tables.event_lines.select("line_id", "event_id", "start_date", "action_type", "total_yield", "is_active", *more)
    lines = exclude_actions(filter_from_year_start(filter_active(lines), as_of), [NURSERY])
    return lines.drop("is_active")


def weekly_groups(tables, as_of=None) -> DataFrame:
    """Calendar groups with the internal ``month`` number (see ``weekly_activity``)."""
    lines = with_date_parts(distinct_lines(calendar_line_filter(tables, as_of)))
    return cal.weekly_groups(cal.per_cycle_week(lines), cycle_dimension(tables))


def weekly_activity(tables, as_of=None) -> DataFrame:
    """Live activity summed by label, area, crop, colour, action, year, week and month.

    A week that spans a month end gives two rows; weeks 0 and 53 are kept; no harvest is lost.
    """
    return weekly_groups(tables, as_of).select(*cal.WEEKLY_KEYS, "total_yield")


def calendar_years(tables, as_of=None) -> list[int]:
    """The years holding calendar activity, read from the filtered lines' dates alone."""
    years = calendar_line_filter(tables, as_of).select(calendar_year("start_date").alias("year"))
    return cal.year_list(years)


@dataclass
class CalendarParts:
    """Intermediate results shared by the calendar reports of one run."""

    spark: SparkSession
    weekly: DataFrame
    cells: DataFrame
    per_label: DataFrame
    years: list[int]


def calendar_parts(tables, as_of=None, weekly: DataFrame | None = None) -> CalendarParts:
    """Build the shared calendar intermediates; pass ``weekly`` to reuse a persisted copy."""
    spark = tables.event_lines.sparkSession
    weekly = weekly if weekly is not None else weekly_groups(tables, as_of)
    cells = cal.cell_groups(weekly)
    return CalendarParts(spark, weekly, cells, cal.label_cells(cells), calendar_years(tables, as_of))


def block_area(tables, as_of=None) -> DataFrame:
    """The area shown beside each label: from its earliest (year, week), smallest area, NULL first."""
    weekly = weekly_groups(tables, as_of)
    return weekly.groupBy("block_label").agg(
        F.min(F.struct("year", "week", "area"))["area"].alias("area")
    )


def activity_years(tables, as_of=None) -> DataFrame:
    """Years with calendar activity (off-grid weeks included) and their week-column counts."""
    years = weekly_groups(tables, as_of).select("year").distinct()
    return years.select(F.col("year").cast("int"), weeks_in_year("year").alias("weeks_in_year"))


def cell_winner(tables, as_of=None) -> DataFrame:
    """The group each (label, year, week) shows, off-grid weeks included, with its group count."""
    cells = cal.cell_groups(weekly_groups(tables, as_of))
    w = F.col("winner")
    return cells.select(
        "block_label",
        F.col("year").cast("int"),
        F.col("week").cast("int"),
        w["area"].alias("area"),
        w["crop"].alias("crop"),
        w["color_code"].alias("color_code"),
        w["action_type"].alias("action_type"),
        w["month_name"].alias("month_name"),
        w["total_yield"].alias("total_yield"),
        F.col("groups_in_cell").cast("bigint"),
    )


def activity_calendar(tables, as_of=None, parts: CalendarParts | None = None) -> DataFrame:
    """The dense calendar: one row per label (NULL is one) and week column, with display fields."""
    parts = parts or calendar_parts(tables, as_of)
    return cal.calendar_grid(parts.per_label, parts.years)


def calendar_changes(tables, as_of=None, since=None) -> DataFrame:
    """Calendar cells whose shown value or colour differs from what was known on ``since``.

    Both calendars cover the same report year; the old one leaves out lines keyed from ``since`` (a week before
    ``as_of`` by default) on. One pass over the lines sums both, and each cell picks its old and new winner.
    """
    day = as_of_column(as_of)
    before = as_of_column(since) if since else F.date_sub(day, 7)

    def keyed_before(date):
        return F.coalesce(F.col("recorded_at") < date.cast("timestamp_ntz"), F.lit(True))

    known = tables.event_lines.where(keyed_before(day))
    lines = calendar_line_filter(tables.replace(event_lines=known), as_of, keyed_before(before).alias("early"))
    per_cycle = with_date_parts(distinct_lines(lines)).groupBy("event_id", "action_type", "year", "week", "month", "early").agg(
        F.sum("total_yield").alias("total_yield"))
    keys = ["block_label", "year", "week", *cal.WINNER_FIELDS]
    groups = per_cycle.join(cycle_dimension(tables), "event_id", "left").groupBy(*keys).agg(
        F.max("early").alias("early"),
        F.sum("total_yield").cast(cal.SUM_TYPE).alias("new_total"),
        F.sum(F.when(F.col("early"), F.col("total_yield"))).cast(cal.SUM_TYPE).alias("old_total"),
    )
    cells = groups.where(on_grid("year", "week")).groupBy("block_label", "year", "week").agg(
        F.max(F.when(F.col("early"), F.struct(*cal.WINNER_FIELDS, F.col("old_total").alias("total_yield")))).alias("old"),
        F.max(F.struct(*cal.WINNER_FIELDS, F.col("new_total").alias("total_yield"))).alias("new"),
    )

    def value(cell):
        shown = cell_yield(F.col(f"{cell}.action_type"), F.col(f"{cell}.total_yield")).cast("string")
        return F.coalesce(cell_text(F.col(f"{cell}.action_type"), F.col(f"{cell}.crop")), shown)

    both = cells.select(
        "block_label", F.col("year").cast("int"), F.col("week").cast("int"), value("old").alias("old_value"), value("new").alias("new_value"),
        fill_color(F.col("old.color_code")).alias("old_fill_hex"), fill_color(F.col("new.color_code")).alias("new_fill_hex"))
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value")) | (F.col("old_fill_hex") != F.col("new_fill_hex")))


def sort_calendar(df: DataFrame) -> DataFrame:
    """Calendar row order: label (NULL first), year, week."""
    return df.orderBy(F.col("block_label").asc_nulls_first(), "year", "week")


def weekly_totals(tables, as_of=None, parts: CalendarParts | None = None) -> DataFrame:
    """Harvest displayed per week column of the calendar; 0.00 for a week without harvest."""
    parts = parts or calendar_parts(tables, as_of)
    return cal.displayed_totals(parts.cells, parts.spark, parts.years)


def calendar_with_totals(tables, as_of=None, parts: CalendarParts | None = None) -> DataFrame:
    """Calendar rows (``is_total`` false) followed by the weekly Total row (``is_total`` true)."""
    parts = parts or calendar_parts(tables, as_of)
    grid = activity_calendar(tables, as_of, parts).withColumn("is_total", F.lit(False))
    totals = weekly_totals(tables, as_of, parts).select(
        F.lit(True).alias("is_total"),
        F.lit(TOTAL_LABEL).alias("block_label"),
        F.lit(None).cast("decimal(18,2)").alias("area"),
        "year",
        "week",
        F.lit(None).cast("string").alias("cell_text"),
        F.col("total_yield").alias("cell_yield"),
        F.lit(None).cast("string").alias("fill_hex"),
        F.lit(False).alias("emphasis"),
    )
    columns = ["is_total", "block_label", "area", "year", "week", "cell_text", "cell_yield", "fill_hex", "emphasis"]
    return grid.select(*columns).unionByName(totals)


def sort_calendar_with_totals(df: DataFrame) -> DataFrame:
    """Sheet order: label rows (NULL label first), then the Total row; weeks in order."""
    return df.orderBy("is_total", F.col("block_label").asc_nulls_first(), "year", "week")


def calendar_week_columns(tables, as_of=None, parts: CalendarParts | None = None) -> DataFrame:
    """Week columns of the sheet: position from 3, header ``Wk n`` and the week's Monday."""
    parts = parts or calendar_parts(tables, as_of)
    return cal.week_columns(parts.spark, parts.years)


def calendar_header_spans(tables, as_of=None, parts: CalendarParts | None = None) -> DataFrame:
    """First and last week column of each year (``month_name`` NULL) and of each month in it."""
    from furrow.functions.dates import header_month, month_name_of

    columns = calendar_week_columns(tables, as_of, parts).withColumn("month", header_month("year", "week"))
    spans = columns.rollup("year", "month").agg(
        F.min("col_position").alias("first_col"), F.max("col_position").alias("last_col")
    )
    return spans.where(F.col("year").isNotNull()).select(
        "year",
        F.when(F.col("month").isNotNull(), month_name_of("month")).alias("month_name"),
        F.col("first_col").cast("int"),
        F.col("last_col").cast("int"),
    )


def week_key(year, week):
    """Sheet key of a week column, such as ``2026-07``."""
    return F.format_string("%d-%02d", year, week)


def calendar_wide_map(tables, as_of=None, parts: CalendarParts | None = None) -> DataFrame:
    """One row per label plus the Total row, with each row's shown cells in a map.

    The label rows are built from each label's winner map directly, so empty cells never
    materialise; the Total row holds every week column, ``0.00`` included.
    """
    parts = parts or calendar_parts(tables, as_of)
    winners = F.map_values(F.col("cells"))
    keys = F.map_keys(F.col("cells"))
    shown = F.transform(
        winners, lambda v: shown_value(cell_text(v["action_type"], v["crop"]), cell_yield(v["action_type"], v["total_yield"]))
    )
    text_keys = F.transform(keys, lambda k: F.format_string("%d-%02d", (k / 100).cast("int"), k % 100))
    entries = F.filter(
        F.arrays_zip(text_keys.alias("k"), shown.alias("v")), lambda e: e["v"].isNotNull()
    )
    labels = parts.per_label.select(
        F.lit(False).alias("is_total"),
        "block_label",
        "area",
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["k"], e["v"]))).alias("cells"),
    )
    totals = weekly_totals(tables, as_of, parts)
    total_row = totals.groupBy().agg(
        F.map_from_entries(
            F.collect_list(F.struct(week_key(F.col("year"), F.col("week")), F.col("total_yield").cast("string")))
        ).alias("cells")
    ).select(
        F.lit(True).alias("is_total"),
        F.lit(TOTAL_LABEL).alias("block_label"),
        F.lit(None).cast("decimal(18,2)").alias("area"),
        "cells",
    )
    return labels.unionByName(total_row)


def calendar_sheet_wide(tables, as_of=None, parts: CalendarParts | None = None) -> DataFrame:
    """The wide sheet: label, area, then one text column per week (``2026-07``), Total row last."""
    parts = parts or calendar_parts(tables, as_of)
    wide = calendar_wide_map(tables, as_of, parts)
    keys = [f"{y}-{w:02d}" for y in parts.years for w in range(1, cal.iso_weeks_in_year(y) + 1)]
    return wide.select(
        "is_total",
        "block_label",
        "area",
        *[F.try_element_at(F.col("cells"), F.lit(k)).alias(k) for k in keys],
    )


def calendar_sheet_export(wide: DataFrame) -> DataFrame:
    """The wide sheet as exported: headings BLOCKS and AREA, labels in order and the Total row last."""
    ordered = wide.orderBy("is_total", F.col("block_label").asc_nulls_first()).drop("is_total")
    return ordered.toDF("BLOCKS", "AREA", *ordered.columns[2:])


def calendar_column_widths(tables, as_of=None, parts: CalendarParts | None = None) -> DataFrame:
    """Display width of every sheet column: its longest text (header included) plus 2.

    Only occupied cells and the weekly totals are measured, so the dense calendar is never built.
    """
    parts = parts or calendar_parts(tables, as_of)
    w = F.col("winner")
    shown = shown_value(cell_text(w["action_type"], w["crop"]), cell_yield(w["action_type"], w["total_yield"]))
    cells = parts.per_label.select(F.explode("cells").alias("slot", "winner")).select(
        F.floor(F.col("slot") / 100).cast("int").alias("year"), (F.col("slot") % 100).cast("int").alias("week"), shown.alias("text")
    )
    totals = weekly_totals(tables, as_of, parts).select("year", "week", F.col("total_yield").cast("string").alias("text"))
    per_week = cells.unionByName(totals).groupBy("year", "week").agg(F.max(F.char_length("text")).alias("longest"))
    columns = calendar_week_columns(tables, as_of, parts)
    weeks = columns.join(per_week, ["year", "week"], "left").select(
        "col_position",
        (F.greatest(F.char_length("week_header"), F.coalesce("longest", F.lit(0))) + 2).cast("int").alias("width"),
    )
    firsts = parts.per_label.groupBy().agg(
        F.max(F.char_length("block_label")).alias("label_len"),
        F.max(F.char_length(F.col("area").cast("string"))).alias("area_len"),
    )
    fixed = firsts.select(
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("col_position"), (F.greatest(F.lit(len("BLOCKS")), F.coalesce("label_len", F.lit(0))) + 2).alias("width")),
                F.struct(F.lit(2).alias("col_position"), (F.greatest(F.lit(len("AREA")), F.coalesce("area_len", F.lit(0))) + 2).alias("width")),
            )
        ).alias("c")
    ).select(F.col("c.col_position").cast("int").alias("col_position"), F.col("c.width").cast("int").alias("width"))
    return fixed.unionByName(weeks)


def calendar_reconciliation(tables, as_of=None, parts: CalendarParts | None = None) -> DataFrame:
    """Per calendar year: harvest recorded, displayed, off the grid and overwritten.

    Worked out from the cells alone (each cell carries its total harvest and its winner), so no
    join is needed; ``harvested = displayed + off_grid + overwritten`` holds by construction.
    """
    parts = parts or calendar_parts(tables, as_of)
    zero = F.lit(0).cast("decimal(28,2)")
    grid = on_grid("year", "week")
    shown = F.when(grid & (F.col("winner.action_type") == HARVESTING), F.coalesce("winner.total_yield", zero)).otherwise(zero)
    per_year = parts.cells.groupBy("year").agg(
        F.sum("harvest").alias("harvested"),
        F.sum(shown).alias("displayed"),
        F.sum(F.when(~grid, F.col("harvest")).otherwise(zero)).alias("off_grid"),
        F.sum(F.when(grid, F.col("harvest")).otherwise(zero) - shown).alias("overwritten"),
    )
    return per_year.select(
        F.col("year").cast("int"),
        *[F.coalesce(F.col(c), zero).cast("decimal(28,2)").alias(c) for c in ["harvested", "displayed", "off_grid", "overwritten"]],
    )
