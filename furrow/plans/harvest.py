"""Harvest analyses: true totals per crop and week, roll-ups, trends, quantiles and samples.

Harvest lines are live lines (one per line id) whose action is exactly ``HARVESTING``, at any
date. Unlike the calendar, nothing is overwritten or dropped off a grid. Lines are summed per
cycle (and day, week or month) before the cycle is joined to its crop or partition, so the
perennial cycle with near-daily harvests is a few hundred rows by the time it is shuffled on
``event_id``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.dates import as_of_column, calendar_week, calendar_year, iso_monday
from furrow.functions.labels import HARVESTING, PLANTING
from furrow.operators.filters import filter_action, filter_active
from furrow.operators.joins import crops_side, cycle_dimension, salted_join
from furrow.operators.lines import distinct_lines
from furrow.operators.stats import day_sessions, exact_median, level_segments
from furrow.plans.quality import action_type_corrections

SUM_TYPE = "decimal(28,2)"


def _zero():
    return F.lit(0).cast(SUM_TYPE)


def harvest_lines(tables) -> DataFrame:
    """Live harvest lines, one per line id: ``line_id, event_id, start_date, total_yield``."""
    lines = filter_action(filter_active(tables.event_lines), HARVESTING)
    return distinct_lines(lines.select("line_id", "event_id", "start_date", "total_yield"))


def cycle_crops(tables) -> DataFrame:
    """``event_id`` to crop name (NULL when the cycle or crop is missing)."""
    return tables.farm_events.select("event_id", "crop_id").join(crops_side(tables.crops, ("crop_id", "crop")), "crop_id", "left").select("event_id", "crop")


def _by_cycle(lines: DataFrame, keys: list, aggs: list) -> DataFrame:
    return lines.groupBy("event_id", *keys).agg(*aggs)


def with_crop(per_cycle: DataFrame, tables) -> DataFrame:
    return per_cycle.join(cycle_crops(tables), "event_id", "left")


def harvest_by_crop_week(tables) -> DataFrame:
    """True harvest per crop name and calendar week (Monday-first, 0 to 53)."""
    lines = harvest_lines(tables).withColumn("year", calendar_year("start_date")).withColumn("week", calendar_week("start_date"))
    per_cycle = _by_cycle(lines, ["year", "week"], [F.count(F.lit(1)).alias("n"), F.sum("total_yield").alias("y")])
    return with_crop(per_cycle, tables).groupBy("crop", "year", "week").agg(
        F.sum("n").cast("bigint").alias("harvest_lines"), F.sum("y").cast(SUM_TYPE).alias("total_yield")
    )


def harvest_rollup_by_block(tables) -> DataFrame:
    """Yearly harvest per partition label, per block and for the farm, in one rollup."""
    lines = harvest_lines(tables).where(F.col("start_date").isNotNull()).withColumn("year", calendar_year("start_date"))
    per_cycle = _by_cycle(lines, ["year"], [F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("total_yield", _zero())).alias("y")])
    places = cycle_dimension(tables, with_crop=False).select("event_id", "block_id", "block_label")
    joined = per_cycle.join(places, "event_id", "left")
    rolled = joined.rollup("year", "block_id", "block_label").agg(
        F.sum("n").cast("bigint").alias("harvest_lines"),
        F.sum("y").cast(SUM_TYPE).alias("total_yield"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "label").when(F.col("_gid") == 1, "block").when(F.col("_gid") == 3, "farm")
    return rolled.where(F.col("_gid") != 7).select(
        F.col("year").cast("int"), level.alias("level"), "block_id", "block_label", "harvest_lines", "total_yield"
    )


def harvest_crop_month_pivot(tables) -> DataFrame:
    """Each crop's yearly harvest in twelve monthly columns (``m01``..``m12``) and a year total.

    The months are a fixed set, so the pivot is twelve conditional sums in one aggregate.
    """
    lines = harvest_lines(tables).where(F.col("start_date").isNotNull())
    lines = lines.withColumn("year", calendar_year("start_date")).withColumn("month", F.month("start_date"))
    per_cycle = _by_cycle(lines, ["year", "month"], [F.sum(F.coalesce("total_yield", _zero())).alias("y")])
    joined = with_crop(per_cycle, tables)
    months = [
        F.coalesce(F.sum(F.when(F.col("month") == m, F.col("y"))), _zero()).cast(SUM_TYPE).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    out = joined.groupBy("crop", "year").agg(*months, F.sum("y").cast(SUM_TYPE).alias("year_total"))
    return out.withColumn("year", F.col("year").cast("int"))


def yield_per_area(tables) -> DataFrame:
    """Yearly harvest of each existing partition against its area."""
    lines = harvest_lines(tables).withColumn("year", calendar_year("start_date"))
    per_cycle = _by_cycle(lines, ["year"], [F.sum("total_yield").alias("y")])
    places = cycle_dimension(tables, with_crop=False)
    existing = tables.company_map.select(F.col("id").alias("partition_id"))
    places = places.join(existing, "partition_id", "left_semi").select("event_id", "partition_id", "block_label", "area")
    joined = per_cycle.join(places, "event_id")
    out = joined.groupBy("partition_id", "year", "block_label", "area").agg(F.sum("y").cast(SUM_TYPE).alias("total_yield"))
    ratio = F.when((F.col("area").isNotNull()) & (F.col("area") != 0), F.col("total_yield").cast("double") / F.col("area").cast("double"))
    return out.select("partition_id", F.col("year").cast("int"), "block_label", "area", "total_yield", ratio.alias("yield_per_area"))


def daily_crop_harvest(tables) -> DataFrame:
    """Harvest per crop and day, NULL yields as 0: ``crop, start_date, day_yield``."""
    lines = harvest_lines(tables).where(F.col("start_date").isNotNull())
    per_cycle = _by_cycle(lines, ["start_date"], [F.sum(F.coalesce("total_yield", _zero())).alias("y")])
    return with_crop(per_cycle, tables).groupBy("crop", "start_date").agg(F.sum("y").cast(SUM_TYPE).alias("day_yield"))


def cumulative_harvest_by_crop(tables) -> DataFrame:
    """Each crop's daily harvest with its running total for the calendar year.

    The window is per crop and year, ordered by day: at most 366 rows each.
    """
    daily = daily_crop_harvest(tables).withColumn("_year", F.year("start_date"))
    w = Window.partitionBy("crop", "_year").orderBy("start_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("crop", "start_date", "day_yield", F.sum("day_yield").over(w).cast(SUM_TYPE).alias("ytd_yield"))


def top_partitions_by_harvest(tables, k: int = 10) -> DataFrame:
    """The ``k`` partition labels with the largest harvest in each calendar year.

    ``row_number() <= k`` lets Spark keep only the top ``k`` rows per year in each task before
    the shuffle, so a year with many labels never gathers them all in one place.
    """
    lines = harvest_lines(tables).where(F.col("start_date").isNotNull()).withColumn("year", calendar_year("start_date"))
    per_cycle = _by_cycle(lines, ["year"], [F.sum(F.coalesce("total_yield", _zero())).alias("y")])
    labels = cycle_dimension(tables, with_crop=False).select("event_id", "block_label")
    per_label = per_cycle.join(labels, "event_id").where(F.col("block_label").isNotNull()).groupBy("year", "block_label").agg(
        F.sum("y").cast(SUM_TYPE).alias("total_yield")
    )
    w = Window.partitionBy("year").orderBy(F.col("total_yield").desc(), F.col("block_label").asc())
    ranked = per_label.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("year").cast("int"), F.col("rank").cast("int"), "block_label", "total_yield")


def weekly_crop_harvest(tables) -> DataFrame:
    """Harvest per crop and ISO week (Monday), NULL yields as 0: ``crop, week_start, total_yield``."""
    lines = harvest_lines(tables).where(F.col("start_date").isNotNull()).withColumn("week_start", iso_monday("start_date"))
    per_cycle = _by_cycle(lines, ["week_start"], [F.sum(F.coalesce("total_yield", _zero())).alias("y")])
    return with_crop(per_cycle, tables).groupBy("crop", "week_start").agg(F.sum("y").cast(SUM_TYPE).alias("total_yield"))


def harvest_week_over_week(tables) -> DataFrame:
    """Each crop's weekly harvest beside the previous calendar week's (0 when none) and the change.

    A range frame of exactly seven days back finds the previous week even when weeks are
    missing in between; each crop's window holds one row per harvested week.
    """
    weekly = weekly_crop_harvest(tables).withColumn("_day", F.unix_date("week_start"))
    w = Window.partitionBy("crop").orderBy("_day").rangeBetween(-7, -7)
    prev = F.coalesce(F.sum("total_yield").over(w), _zero()).cast(SUM_TYPE)
    return weekly.select("crop", "week_start", "total_yield", prev.alias("previous_yield")).withColumn(
        "change", (F.col("total_yield") - F.col("previous_yield")).cast(SUM_TYPE)
    )


def monthly_harvest(tables) -> DataFrame:
    """Harvest lines, total and mean yield per crop name and calendar month."""
    lines = harvest_lines(tables).where(F.col("start_date").isNotNull())
    lines = lines.withColumn("year", calendar_year("start_date")).withColumn("month", F.month("start_date"))
    per_cycle = _by_cycle(
        lines, ["year", "month"],
        [F.count(F.lit(1)).alias("n"), F.sum("total_yield").alias("y"), F.count("total_yield").alias("known")],
    )
    out = with_crop(per_cycle, tables).groupBy("crop", "year", "month").agg(
        F.sum("n").cast("bigint").alias("harvest_lines"),
        F.sum("y").cast(SUM_TYPE).alias("total_yield"),
        F.sum("known").alias("_known"),
    )
    avg = F.when(F.col("_known") > 0, F.col("total_yield").cast("double") / F.col("_known"))
    return out.select("crop", F.col("year").cast("int"), F.col("month").cast("int"), "harvest_lines", "total_yield", avg.alias("avg_yield"))


def crop_harvest_lines(tables) -> DataFrame:
    """Harvest lines with their crop name: ``line_id, event_id, crop, start_date, total_yield``.

    A line-level join; the lines of hot cycles are spread (see ``salted_join``).
    """
    harvest = filter_action(filter_active(tables.event_lines), HARVESTING)
    return salted_join(harvest_lines(tables), cycle_crops(tables), "event_id", "line_id", probe=harvest)


def yield_outliers(tables, factor: int = 100) -> DataFrame:
    """Harvest lines whose yield is not positive or above ``factor`` times the crop's median.

    The median is exact, over the crop's positive yields (see ``exact_median``); the per-crop
    medians, one row per crop name, are joined back.
    """
    lines = crop_harvest_lines(tables).where(F.col("total_yield").isNotNull())
    medians = exact_median(
        lines.where(F.col("total_yield") > 0), ["crop"], "total_yield", "crop_median", "decimal(28,4)"
    )
    joined = lines.join(medians, lines["crop"].eqNullSafe(medians["crop"]), "left").drop(medians["crop"])
    reason = (
        F.when(F.col("total_yield") <= 0, "non_positive")
        .when(F.col("total_yield") > F.col("crop_median") * factor, "too_large")
    )
    return joined.select("line_id", "crop", "total_yield", "crop_median", reason.alias("reason")).where(F.col("reason").isNotNull())


def clean_harvest_lines(tables, factor: int = 100) -> DataFrame:
    """Live harvest lines under any spelling, with why a line is rejected: ``reason`` is NULL for clean ones.

    Columns: ``line_id, event_id, crop, start_date, total_yield, recorded_action, action_type, reason``. The limit
    is ``factor`` times the crop's median over exactly spelled lines. NULL yields are kept.
    """
    spellings = action_type_corrections(tables).where(F.col("standard_action") == HARVESTING).select("action_type")
    exact = tables.event_lines.sparkSession.createDataFrame([(HARVESTING,)], "action_type string")
    live = filter_active(tables.event_lines).select("line_id", "event_id", "start_date", "total_yield", "action_type")
    # Spellings are few and most harvests share one, so they go to the lines: by spelling, one task would get most lines.
    lines = distinct_lines(live.join(F.broadcast(spellings.unionByName(exact)), "action_type", "left_semi"))
    joined = salted_join(lines, cycle_crops(tables), "event_id", "line_id", probe=filter_active(tables.event_lines))
    medians = exact_median(joined.where((F.col("action_type") == HARVESTING) & (F.col("total_yield") > 0)), ["crop"], "total_yield", "crop_median", "decimal(28,4)")
    with_limit = joined.join(medians, joined["crop"].eqNullSafe(medians["crop"]), "left").drop(medians["crop"])
    reason = F.when(F.col("total_yield") <= 0, "non_positive").when(F.col("total_yield") > F.col("crop_median") * factor, "too_large")
    return with_limit.select("line_id", "event_id", "crop", "start_date", "total_yield", F.col("action_type").alias("recorded_action"),
                             F.lit(HARVESTING).alias("action_type"), reason.alias("reason"))


def clean_weekly_harvest(lines: DataFrame) -> DataFrame:
    """Weekly harvest as recorded, recovered from misspelt lines, rejected and clean, from ``clean_harvest_lines``."""
    plain, rejected = F.col("recorded_action") == HARVESTING, F.col("reason").isNotNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("total_yield"))), _zero()).cast(SUM_TYPE)

    weekly = lines.groupBy(calendar_year("start_date").cast("int").alias("year"), calendar_week("start_date").alias("week")).agg(
        total(plain).alias("recorded_yield"), total(~plain).alias("respelled_yield"), total(rejected).alias("rejected_yield"),
        F.count(F.when(~rejected, 1)).cast("bigint").alias("clean_lines"))
    clean = (F.col("recorded_yield") + F.col("respelled_yield") - F.col("rejected_yield")).cast(SUM_TYPE)
    return weekly.select("year", "week", "recorded_yield", "respelled_yield", "rejected_yield", clean.alias("clean_yield"), "clean_lines")


def harvest_week_versions(tables) -> DataFrame:
    """Every past state of the weekly harvest totals, each with the days it was the known one.

    A line is known from the day it was keyed; lines without one are left out. Lines are summed per cycle
    and day before the crop is joined, and a week's window holds one row per day on which it changed.
    """
    lines = filter_action(filter_active(tables.event_lines), HARVESTING).where(F.col("recorded_at").isNotNull())
    lines = distinct_lines(lines.select("line_id", "event_id", "start_date", "total_yield", F.to_date("recorded_at").alias("valid_from")))
    lines = lines.withColumn("year", calendar_year("start_date").cast("int")).withColumn("week", calendar_week("start_date"))
    per_cycle = _by_cycle(lines, ["year", "week", "valid_from"], [F.count(F.lit(1)).alias("n"), F.sum("total_yield").alias("y")])
    daily = with_crop(per_cycle, tables).groupBy("crop", "year", "week", "valid_from").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    week = Window.partitionBy("crop", "year", "week").orderBy("valid_from")
    known = week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "crop", "year", "week", "valid_from", F.lead("valid_from").over(week).alias("valid_to"),
        F.sum("n").over(known).cast("bigint").alias("harvest_lines"), F.sum("y").over(known).cast(SUM_TYPE).alias("total_yield"))


def harvest_known_on(versions: DataFrame, day) -> DataFrame:
    """The weekly harvest totals as they stood at the end of ``day``, from the stored versions."""
    day = as_of_column(day)
    return versions.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).drop("valid_from", "valid_to")


def harvest_sessions(tables, gap_days: int = 3) -> DataFrame:
    """Runs of picking days per cycle, each day at most ``gap_days`` after the previous one."""
    lines = harvest_lines(tables).where(F.col("event_id").isNotNull() & F.col("start_date").isNotNull())
    days = lines.groupBy("event_id", "start_date").agg(F.sum(F.coalesce("total_yield", _zero())).alias("y"))
    sessions = day_sessions(days, ["event_id"], "start_date", gap_days)
    return sessions.groupBy("event_id", "session_start").agg(
        F.max("start_date").alias("session_end"),
        F.count(F.lit(1)).cast("bigint").alias("harvest_days"),
        F.sum("y").cast(SUM_TYPE).alias("total_yield"),
    )


def yield_projection_vs_actual(tables) -> DataFrame:
    """Each crop's latest projection for a season against the harvest recorded that year."""
    proj = tables.crops_yield_project.where(F.col("crop_id").isNotNull() & F.col("season_year").isNotNull())
    latest = proj.groupBy("crop_id", "season_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("projections"),
        F.max_by("projected_yield", F.struct("created_at", "project_id")).alias("projected_yield"),
    )
    lines = harvest_lines(tables).withColumn("season_year", calendar_year("start_date"))
    per_cycle = _by_cycle(lines, ["season_year"], [F.sum("total_yield").alias("y")])
    actual = per_cycle.join(tables.farm_events.select("event_id", "crop_id"), "event_id").groupBy("crop_id", "season_year").agg(
        F.sum("y").cast(SUM_TYPE).alias("actual_yield")
    )
    out = latest.join(actual, ["crop_id", "season_year"], "left")
    ratio = F.when(
        F.col("projected_yield").isNotNull() & (F.col("projected_yield") != 0),
        F.col("actual_yield").cast("double") / F.col("projected_yield").cast("double"),
    )
    return out.select("crop_id", F.col("season_year").cast("int"), "projections", "projected_yield", "actual_yield", ratio.alias("ratio"))


def smoothed_weekly_harvest(tables, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed weekly harvest per crop over a dense series of weeks.

    Each week is ``alpha * total + (1 - alpha) * previous``, the first one its own total; weeks without
    lines count as 0. A crop's task holds one sum per week, so it is bounded by the calendar.
    """
    def smooth(weekly):
        import pandas as pd

        totals = dict(zip(weekly["week_start"], weekly["total_yield"]))
        week, last, value, rows = min(totals), max(totals), None, []
        while week <= last:
            total = totals.get(week, Decimal(0))
            value = float(total) if value is None else alpha * float(total) + (1 - alpha) * value
            rows.append((weekly["crop"].iloc[0], week, total, value))
            week += dt.timedelta(days=7)
        return pd.DataFrame(rows, columns=["crop", "week_start", "total_yield", "smoothed"])

    return weekly_crop_harvest(tables).groupBy("crop").applyInPandas(
        smooth, f"crop string, week_start date, total_yield {SUM_TYPE}, smoothed double")


def harvest_level_shifts(tables, least_weeks: int = 8) -> DataFrame:
    """Stretches of weeks over which a crop's weekly harvest kept one level, and the shifts between them.

    Levels are logarithms, so a shift is a ratio of harvests. What a further stretch must gain grows with the
    crop's usual change from week to week. A crop's task holds one value per week, bounded by the calendar.
    """
    def segments(weekly):
        import pandas as pd

        weekly = weekly.sort_values("week_start")
        levels = np.log1p(np.maximum(weekly["total_yield"].astype(float).to_numpy(), 0))
        usual = np.mean(np.diff(levels) ** 2) / 2 if len(levels) > 1 else 0
        weeks, before, rows = weekly["week_start"].to_list(), None, []
        for start, end in level_segments(levels, least_weeks, 3 * np.log(len(levels)) * max(0.01, usual)):
            level = float(levels[start:end].mean())
            rows.append((weekly["crop"].iloc[0], weeks[start], weeks[end - 1], end - start, level, None if before is None else level - before))
            before = level
        return pd.DataFrame(rows, columns=["crop", "segment_start", "segment_end", "weeks", "mean_level", "shift"])

    return smoothed_weekly_harvest(tables).groupBy("crop").applyInPandas(
        segments, "crop string, segment_start date, segment_end date, weeks int, mean_level double, shift double")


def crop_picking_curve(tables) -> DataFrame:
    """How each crop's harvest spreads over the whole weeks after its cycles' first planting.

    Lines are summed per cycle and week before the crop is joined; a crop's window then holds one
    row per week. Harvest dated before the planting, or without one, is left out.
    """
    plantings = filter_action(filter_active(tables.event_lines), PLANTING)
    first = plantings.groupBy("event_id").agg(F.min("start_date").alias("planted_on"))
    daily = _by_cycle(harvest_lines(tables), ["start_date"], [F.sum(F.coalesce("total_yield", _zero())).alias("y")])
    days_after = F.datediff("start_date", "planted_on")
    weekly = daily.join(first, "event_id").where(days_after >= 0).groupBy(
        "event_id", F.floor(days_after / 7).cast("int").alias("weeks_after")).agg(F.sum("y").alias("y"))
    curve = with_crop(weekly, tables).groupBy("crop", "weeks_after").agg(
        F.count(F.lit(1)).cast("bigint").alias("cycles"), F.sum("y").cast(SUM_TYPE).alias("total_yield"))
    total = F.sum("total_yield").over(Window.partitionBy("crop")).cast("double")
    return curve.withColumn("yield_share", F.when(total != 0, F.col("total_yield").cast("double") / total))


def harvest_reporting_completeness(tables) -> DataFrame:
    """How much of each week's harvest had been keyed in after how many weeks.

    Lines keyed ahead of their week count as lag 0. The running window of a week holds one row per lag.
    """
    lines = filter_action(filter_active(tables.event_lines), HARVESTING)
    lines = lines.where(F.col("start_date").isNotNull() & F.col("recorded_at").isNotNull())
    lines = distinct_lines(lines.select("line_id", "start_date", "recorded_at", "total_yield"))
    lines = lines.withColumn("week_start", iso_monday("start_date"))
    late = F.datediff(iso_monday(F.to_date("recorded_at")), "week_start") / 7
    per_lag = lines.groupBy("week_start", F.greatest(late, F.lit(0)).cast("int").alias("lag_weeks")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_lines"), F.sum(F.coalesce("total_yield", _zero())).alias("_y"))
    week = Window.partitionBy("week_start")
    known = week.orderBy("lag_weeks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_lag.select(
        "week_start", "lag_weeks", "new_lines",
        F.sum("new_lines").over(known).alias("known_lines"),
        F.sum("_y").over(known).cast(SUM_TYPE).alias("known_yield"),
        (F.sum("new_lines").over(known) / F.sum("new_lines").over(week)).alias("known_share"),
    )


def approx_yield_quantiles_by_crop(tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of yield per harvest line, per crop.

    ``percentile_approx`` keeps a mergeable sketch per crop (combined map-side); with the default
    accuracy the rank error is at most 1/10000 of the crop's lines, and small crops are exact.
    """
    lines = crop_harvest_lines(tables).where(F.col("total_yield").isNotNull())
    q = F.percentile_approx("total_yield", [0.5, 0.9, 0.99], accuracy)
    out = lines.groupBy("crop").agg(F.count(F.lit(1)).cast("bigint").alias("harvest_lines"), q.alias("q"))
    return out.select(
        "crop", "harvest_lines",
        *[F.col("q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def stratified_line_sample(tables, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of harvest lines: each kept with probability ``fraction``, plus the
    lowest-draw line of any crop that would otherwise have none.

    The draw is a hash of (line id, seed), so it does not depend on partitioning or retries. It comes
    before the crop is joined: only drawn lines and each cycle's lowest one are joined.
    """
    draw = (F.abs(F.xxhash64(F.col("line_id"), F.lit(seed))) % F.lit(1 << 53)).cast("double") / float(1 << 53)
    lines = harvest_lines(tables).withColumn("_u", draw)
    drawn = lines.where(F.col("_u") < fraction)
    kept = salted_join(drawn, cycle_crops(tables), "event_id", "line_id", probe=drawn)
    lowest = lines.groupBy("event_id").agg(F.min(F.struct("_u", "line_id", "start_date", "total_yield")).alias("m"))
    forced = with_crop(lowest, tables).groupBy("crop").agg(F.min("m").alias("m")).select("m.line_id", "crop", "m.start_date", "m.total_yield")
    return kept.select("line_id", "crop", "start_date", "total_yield").unionByName(forced).distinct()
