"""Weekly activity groups and the partition-by-week calendar grid.

The calendar shows, for every label (block and partition name) and every week column, the one
activity group that wins the cell. Its construction avoids both a cross join and a join of the
dense grid:

1. ``weekly_groups`` sums lines by label, area, crop, colour, action, year, week and month.
   Lines are first summed per cycle and week, so a cycle with daily harvests becomes a few rows
   before the shuffle on ``event_id`` that joins the cycle dimension.
2. ``cell_groups`` keeps one winner per (label, year, week) with ``max(struct(...))``, an
   aggregate Spark combines map-side, plus the smallest area of the cell for ``block_area``.
3. ``label_cells`` gathers each label's cells into a map keyed by ``year * 100 + week``; a label
   has at most 54 cells a year, so the map is bounded by the calendar, not by the data.
4. ``calendar_grid`` explodes the week spine for each label and looks its cells up in the map:
   a narrow step, no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.dates import month_name_of, on_grid, weeks_in_year, week_header, week_monday
from furrow.functions.labels import HARVESTING, cell_text, cell_yield, fill_color

WEEKLY_KEYS = ["block_label", "area", "crop", "color_code", "action_type", "year", "week", "month_name"]
# Order in which the groups of one cell compete; all descending with NULLs last.
WINNER_FIELDS = ["area", "crop", "color_code", "action_type", "month"]
SUM_TYPE = "decimal(28,2)"


def weekly_groups(per_cycle_week: DataFrame, cycles: DataFrame) -> DataFrame:
    """Sum per-cycle weekly sums into calendar groups.

    ``per_cycle_week`` has ``event_id, action_type, year, week, month, total_yield`` (one row per
    cycle, action and week-month); ``cycles`` is the cycle dimension. The result has
    ``WEEKLY_KEYS``, ``month`` and ``total_yield`` (NULL only when every line's yield is NULL).
    """
    joined = per_cycle_week.join(cycles, "event_id", "left")
    keys = [k for k in WEEKLY_KEYS if k != "month_name"] + ["month"]
    return (
        joined.groupBy(*keys)
        .agg(F.sum("total_yield").cast(SUM_TYPE).alias("total_yield"))
        .withColumn("month_name", month_name_of("month"))
    )


def per_cycle_week(lines: DataFrame) -> DataFrame:
    """Sum de-duplicated lines (with date parts) per cycle, action, year, week and month."""
    return lines.groupBy("event_id", "action_type", "year", "week", "month").agg(
        F.sum("total_yield").alias("total_yield")
    )


def cell_groups(weekly: DataFrame) -> DataFrame:
    """One row per (block_label, year, week) of ``weekly``, off-grid weeks included.

    ``winner`` is the struct of the group that sorts first by area, crop, colour, action and
    month number, all descending with NULLs last (``max`` of a struct orders NULL fields first,
    so the maximum is exactly that group). ``min_area`` is the cell's smallest area, NULL first;
    ``groups_in_cell`` counts the cell's groups and ``harvest`` sums all its harvest groups.
    """
    winner = F.struct(*WINNER_FIELDS, "month_name", "total_yield")
    harvest = F.when(F.col("action_type") == HARVESTING, F.coalesce("total_yield", F.lit(0).cast(SUM_TYPE)))
    return weekly.groupBy("block_label", "year", "week").agg(
        F.max(winner).alias("winner"),
        F.min(F.struct("area")).alias("min_area"),
        F.count(F.lit(1)).alias("groups_in_cell"),
        F.coalesce(F.sum(harvest), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias("harvest"),
    )


def label_cells(cells: DataFrame) -> DataFrame:
    """Per label: ``area`` (from the earliest cell, smallest area, NULL first) and ``cells``, a
    map from ``year * 100 + week`` to the winner of each on-grid cell."""
    entry = F.when(
        on_grid("year", "week"),
        F.struct((F.col("year") * 100 + F.col("week")).alias("key"), F.col("winner").alias("value")),
    )
    return cells.groupBy("block_label").agg(
        F.min(F.struct("year", "week", F.col("min_area.area").alias("area")))["area"].alias("area"),
        F.map_from_entries(F.collect_list(entry)).alias("cells"),
    )


def year_list(years: DataFrame) -> list[int]:
    """Collect the calendar's years: one small row per year that the date type can hold."""
    return sorted(r["year"] for r in years.select("year").distinct().where(F.col("year").isNotNull()).collect())


def spine_slots(years: list[int]):
    """Generator Column of the week spine: one struct (year, week) per calendar week column."""
    year_array = F.array(*[F.lit(y) for y in years]) if years else F.array().cast("array<int>")
    per_year = F.transform(
        year_array,
        lambda y: F.transform(
            F.sequence(F.lit(1), weeks_in_year(y)),
            lambda w: F.struct(y.alias("year"), w.alias("week")),
        ),
    )
    return F.flatten(per_year)


def week_spine(spark: SparkSession, years: list[int]) -> DataFrame:
    """The calendar's week columns: ``year, week`` for weeks 1 to the ISO week count of each year."""
    return spark.range(1).select(F.explode(spine_slots(years)).alias("s")).select("s.year", "s.week")


def iso_weeks_in_year(year: int) -> int:
    """Python form of ``weeks_in_year`` for the collected year list."""
    return dt.date(year, 12, 28).isocalendar()[1]


def week_columns(spark: SparkSession, years: list[int]) -> DataFrame:
    """Week columns numbered from 3 across years in (year, week) order, with header and Monday.

    Positions are arithmetic: 2 + the weeks of earlier years + the week number, so no window or
    sort over the spine is needed.
    """
    offsets, total = [], 0
    for y in years:
        offsets += [F.lit(y), F.lit(total)]
        total += iso_weeks_in_year(y)
    offset = F.create_map(*offsets)[F.col("year")] if offsets else F.lit(0)
    return week_spine(spark, years).select(
        F.col("year").cast("int").alias("year"),
        F.col("week").cast("int").alias("week"),
        (F.lit(2) + offset + F.col("week")).cast("int").alias("col_position"),
        week_header("week").alias("week_header"),
        week_monday("year", "week").alias("week_monday"),
    )


def calendar_grid(per_label: DataFrame, years: list[int]) -> DataFrame:
    """The dense calendar: every label times every week column, with display fields."""
    slot = F.explode(spine_slots(years)).alias("slot")
    grid = per_label.select("block_label", "area", "cells", slot)
    w = F.try_element_at(F.col("cells"), F.col("slot.year") * 100 + F.col("slot.week"))
    text = cell_text(w["action_type"], w["crop"])
    return grid.select(
        "block_label",
        "area",
        F.col("slot.year").cast("int").alias("year"),
        F.col("slot.week").cast("int").alias("week"),
        text.alias("cell_text"),
        cell_yield(w["action_type"], w["total_yield"]).cast(SUM_TYPE).alias("cell_yield"),
        fill_color(w["color_code"]).alias("fill_hex"),
        text.isNotNull().alias("emphasis"),
    )


def displayed_totals(cells: DataFrame, spark: SparkSession, years: list[int]) -> DataFrame:
    """Harvest displayed per week column: the winners' harvest of on-grid cells, 0.00 if none.

    The winners are summed per week (a few hundred groups, combined map-side) and a zero row per
    spine week is added before the final sum, so no join with the spine is needed.
    """
    shown = cells.where(on_grid("year", "week") & (F.col("winner.action_type") == HARVESTING)).select(
        "year", "week", F.col("winner.total_yield").alias("total_yield")
    )
    zeros = week_spine(spark, years).select("year", "week", F.lit(0).cast(SUM_TYPE).alias("total_yield"))
    return (
        shown.unionByName(zeros)
        .groupBy("year", "week")
        .agg(F.coalesce(F.sum("total_yield"), F.lit(0)).cast(SUM_TYPE).alias("total_yield"))
        .select(F.col("year").cast("int"), F.col("week").cast("int"), "total_yield")
    )
