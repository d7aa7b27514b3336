"""The land-preparation report: recent and upcoming plantings and whether their land is ready."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.dates import calendar_week, calendar_year, display_date, week_year_label
from furrow.functions.labels import PLANTING, clearance_status, status_fill, status_font
from furrow.operators.filters import filter_action, filter_active, filter_lookback
from furrow.operators.joins import cycle_dimension, join_prep_batches

REPORT_COLUMNS = ["block_label", "crop", "planting_date", "planting_week_year", "status"]
# Export headings of the report's five columns, in order.
REPORT_HEADERS = ["Partition", "Crop", "Planting Date", "Planting Wk-Year", "Status"]


def planting_rows(tables, lines: DataFrame) -> DataFrame:
    """Distinct (cycle, planting day) pairs with cycle attributes and one row per readiness value.

    Lines are reduced to distinct (event_id, start_date) first, so re-delivered copies and
    same-day lines collapse before any join; batches are reduced to one row per cycle.
    """
    plantings = lines.select("event_id", "start_date").distinct()
    with_flags = join_prep_batches(plantings, tables.land_prep_batches)
    cycles = cycle_dimension(tables).select("event_id", "block_label", "crop", "color_code")
    return with_flags.join(cycles, "event_id", "left")


def land_prep_rows(tables, as_of=None, days: int = 7) -> DataFrame:
    """Report rows with the hidden sort keys (``start_date``, ``event_id``, ``ready_for_planting``)."""
    lines = tables.event_lines.select("event_id", "start_date", "action_type", "is_active")
    lines = filter_lookback(filter_action(filter_active(lines), PLANTING), as_of, days)
    rows = planting_rows(tables, lines)
    return rows.select(
        "event_id",
        "start_date",
        "ready_for_planting",
        "block_label",
        "crop",
        display_date("start_date").alias("planting_date"),
        week_year_label(calendar_week("start_date"), calendar_year("start_date")).alias("planting_week_year"),
        clearance_status("ready_for_planting").alias("status"),
    )


def land_prep_report(tables, as_of=None, days: int = 7) -> DataFrame:
    """Live plantings dated from ``as_of`` minus ``days`` on, one row per (cycle, day, readiness).

    A cycle with batches flagged 1, 0 and NULL gives three rows, two of them equal; rows are
    ordered by planting date (then cycle and flag, to make the order total).
    """
    rows = land_prep_rows(tables, as_of, days)
    ordered = rows.orderBy("start_date", "event_id", F.col("ready_for_planting").asc_nulls_first())
    return ordered.select(*REPORT_COLUMNS)


def land_prep_sheet(tables, as_of=None, days: int = 7) -> DataFrame:
    """Report rows with the status cell's fill and font colours."""
    return land_prep_report(tables, as_of, days).select(
        *REPORT_COLUMNS, status_fill("status").alias("fill_hex"), status_font("status").alias("font_hex")
    )


def column_widths(df: DataFrame, headers: list[str]) -> DataFrame:
    """Width of each column for export: longest header or non-NULL value, in characters, plus 2.

    One aggregate pass over ``df`` computes every column's longest value.
    """
    lengths = df.agg(*[F.max(F.char_length(F.col(c).cast("string"))).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(
            F.lit(h).alias("header"),
            (F.greatest(F.lit(len(h)), F.coalesce(F.col(f"c{i}"), F.lit(0))) + 2).cast("int").alias("width"),
        )
        for i, h in enumerate(headers)
    ]
    return lengths.select(F.explode(F.array(*entries)).alias("w")).select("w.header", "w.width")


def report_column_widths(tables, as_of=None, days: int = 7) -> DataFrame:
    """Export width of each land-preparation report column, by its heading."""
    return column_widths(land_prep_report(tables, as_of, days), REPORT_HEADERS)


def readiness_summary_by_week(tables, as_of=None, days: int = 7) -> DataFrame:
    """Cleared and uncleared report rows per planting week, with the week's first planting day."""
    rows = land_prep_rows(tables, as_of, days)
    return rows.groupBy("planting_week_year").agg(
        F.count(F.when(F.col("status") == "Cleared", 1)).alias("cleared_rows"),
        F.count(F.when(F.col("status") != "Cleared", 1)).alias("not_cleared_rows"),
        F.min("start_date").alias("first_planting"),
    )
