"""Line-level reports: enriched live lines, date forms and planting readiness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.dates import (
    calendar_week,
    calendar_year,
    display_date,
    iso_monday,
    iso_week,
    month_name,
    week_header,
    week_year_label,
)
from furrow.functions.labels import PLANTING, clearance_status
from furrow.operators.filters import filter_action, filter_active
from furrow.operators.joins import cycle_dimension, join_prep_batches, salted_join
from furrow.operators.lines import distinct_lines

ACTIVITY_LINE_COLUMNS = [
    "line_id", "event_id", "block_label", "area", "crop", "color_code", "action_type",
    "start_date", "week", "year", "month_name", "total_yield",
]


def activity_lines(tables) -> DataFrame:
    """Every live line once, with partition label, area, crop, colour and date parts.

    Lines cannot be summed first here, so the cycle join spreads the lines of hot cycles (such as
    a perennial crop with daily lines) over many tasks.
    """
    lines = filter_active(tables.event_lines).select(
        "line_id", "event_id", "start_date", "action_type", "total_yield"
    )
    joined = salted_join(distinct_lines(lines), cycle_dimension(tables), "event_id", "line_id", probe=lines)
    return joined.select(
        "line_id",
        "event_id",
        "block_label",
        "area",
        "crop",
        "color_code",
        "action_type",
        "start_date",
        calendar_week("start_date").alias("week"),
        calendar_year("start_date").alias("year"),
        month_name("start_date").alias("month_name"),
        "total_yield",
    )


def date_parts(tables) -> DataFrame:
    """Every calendar and display form of each distinct activity date (all lines, any flag)."""
    dates = tables.event_lines.select("start_date").where(F.col("start_date").isNotNull()).distinct()
    d = F.col("start_date")
    return dates.select(
        d,
        calendar_week(d).alias("week"),
        calendar_year(d).alias("year"),
        iso_week(d).alias("iso_week"),
        month_name(d).alias("month_name"),
        display_date(d).alias("display_date"),
        week_year_label(calendar_week(d), calendar_year(d)).alias("week_year_label"),
        week_header(calendar_week(d)).alias("week_header"),
        iso_monday(d).alias("iso_monday"),
    )


def planting_readiness(tables) -> DataFrame:
    """Every live planting (any date) per distinct (cycle, day, readiness value) of its batches."""
    lines = filter_action(filter_active(tables.event_lines), PLANTING)
    plantings = lines.select("event_id", "start_date").distinct()
    with_flags = join_prep_batches(plantings, tables.land_prep_batches)
    cycles = cycle_dimension(tables).select("event_id", "block_label", "crop", "color_code")
    return with_flags.join(cycles, "event_id", "left").select(
        "event_id",
        "start_date",
        "ready_for_planting",
        "block_label",
        "crop",
        "color_code",
        clearance_status("ready_for_planting").alias("status"),
        "batch_count",
    )
