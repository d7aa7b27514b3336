"""Publishing the land-preparation and calendar outputs for one report date."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from furrow.functions.dates import lookback_start, year_start
from furrow.functions.labels import NURSERY, PLANTING
from furrow.operators.joins import cycle_dimension
from furrow.plans import calendar as calendar_plans
from furrow.plans import land_prep as land_prep_plans
from furrow.plans import legend as legend_plans
from furrow.sources.sinks import commit, new_run_id, write_output

REPORTS = ("land_prep_report", "activity_calendar", "weekly_totals", "crop_legend")


def shared_inputs(tables, as_of=None):
    """Read the line table and the cycle dimension once for all four outputs.

    The live lines are narrowed to the columns and rows any output needs (the calendar's range and
    the land-preparation look-back). Of all other lines only the cycle ids stay, once each, for the legend. The
    result is kept on disk; if an executor is lost its blocks are recomputed from the scan.
    """
    lines = tables.event_lines.where(F.col("is_active") == 1).select(
        "line_id", "event_id", "start_date", "action_type", "total_yield", "is_active"
    )
    in_calendar = (F.col("start_date") >= year_start(as_of)) & F.col("action_type").isNotNull() & (F.col("action_type") != NURSERY)
    in_land_prep = (F.col("action_type") == PLANTING) & (F.col("start_date") >= lookback_start(as_of, 7))
    keep_row = in_calendar | in_land_prep
    narrowed = lines.select(
        F.when(keep_row, F.col("line_id")).alias("line_id"),
        "event_id",
        F.when(keep_row, F.col("start_date")).alias("start_date"),
        F.when(keep_row, F.col("action_type")).alias("action_type"),
        F.when(keep_row, F.col("total_yield")).alias("total_yield"),
        "is_active",
    ).distinct().persist(StorageLevel.DISK_ONLY)
    cycles = cycle_dimension(tables).persist(StorageLevel.DISK_ONLY)
    return narrowed, cycles


def report_frames(tables, as_of=None) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The four outputs for ``as_of``, sharing one read of the lines and one calendar build.

    Also returns the persisted intermediates, to be released once the outputs are written.
    """
    lines, cycles = shared_inputs(tables, as_of)
    # Rows outside both report ranges keep only their cycle id, which the legend needs.
    report_tables = tables.replace(event_lines=lines.where(F.col("line_id").isNotNull()))
    used_crops = lines.select("event_id").distinct().join(cycles, "event_id").select("crop_id", "crop", "color_code").distinct()
    weekly = calendar_plans.weekly_groups(report_tables, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    parts = calendar_plans.calendar_parts(report_tables, as_of, weekly=weekly)
    frames = {
        "land_prep_report": land_prep_plans.land_prep_report(report_tables, as_of),
        "activity_calendar": calendar_plans.sort_calendar(calendar_plans.activity_calendar(report_tables, as_of, parts)),
        "weekly_totals": calendar_plans.weekly_totals(report_tables, as_of, parts).orderBy("year", "week"),
        "crop_legend": legend_plans.crop_legend(tables, used_crops),
    }
    return frames, [lines, cycles, weekly]


def publish_reports(tables, as_of=None, target: str | None = None, fmt: str = "csv") -> DataFrame:
    """Compute the four outputs; with ``target``, write them all and commit them together.

    Returns one row per output with its number of rows.
    """
    frames, persisted = report_frames(tables, as_of)
    spark = tables.event_lines.sparkSession
    try:
        if target:
            run_id = new_run_id()
            written, counted = [], {name: Observation() for name in REPORTS}
            for name in REPORTS:
                headers = land_prep_plans.REPORT_HEADERS if name == "land_prep_report" else None
                frame = frames[name].observe(counted[name], F.count(F.lit(1)).alias("rows"))
                written.append(write_output(frame, target, name, run_id, fmt, headers=headers))
            counts = {name: seen.get["rows"] for name, seen in counted.items()}
            commit(spark, target, written)
        else:
            counts = {name: frames[name].count() for name in REPORTS}
    finally:
        for df in persisted:
            df.unpersist()
    rows = [(name, int(counts[name])) for name in REPORTS]
    return spark.createDataFrame(rows, "report string, row_count bigint")
