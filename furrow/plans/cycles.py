"""Crop-cycle analyses: milestones, stages, rotations, occupancy and planned work."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.dates import as_of_column, calendar_week, calendar_year, iso_monday
from furrow.functions.labels import HARVESTING, NURSERY, PLANTING, STANDARD_ACTIONS, UPROOTING, block_label, clearance_status
from furrow.operators.filters import filter_action, filter_active
from furrow.operators.intervals import days_per_year, merge_spans, overlap_profile
from furrow.operators.joins import crops_side, cycle_dimension
from furrow.operators.lines import distinct_lines
from furrow.operators.matching import newest_before
from furrow.operators.stats import day_ordered_positions, exact_median
from furrow.plans.harvest import cycle_crops, harvest_lines

SUM_TYPE = "decimal(28,2)"


def live_lines(tables, columns=("line_id", "event_id", "start_date", "action_type", "total_yield")) -> DataFrame:
    """Live lines, one per line id."""
    return distinct_lines(filter_active(tables.event_lines).select(*columns))


def crop_cycle_timeline(tables) -> DataFrame:
    """Per cycle with live lines: nursery, planting, harvest and uprooting dates, yield, lines.

    One aggregate per cycle; the hot cycle is combined map-side like any other.
    """
    lines = live_lines(tables).where(F.col("event_id").isNotNull())
    a = F.col("action_type")
    per_cycle = lines.groupBy("event_id").agg(
        F.min(F.when(a == NURSERY, F.col("start_date"))).alias("nursery_date"),
        F.min(F.when(a == PLANTING, F.col("start_date"))).alias("planting_date"),
        F.min(F.when(a == HARVESTING, F.col("start_date"))).alias("first_harvest"),
        F.max(F.when(a == HARVESTING, F.col("start_date"))).alias("last_harvest"),
        F.max(F.when(a == UPROOTING, F.col("start_date"))).alias("uprooting_date"),
        F.sum(F.when(a == HARVESTING, F.col("total_yield"))).cast(SUM_TYPE).alias("harvest_yield"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
    )
    out = per_cycle.join(cycle_crops(tables), "event_id", "left")
    return out.select(
        "event_id", "crop", "nursery_date", "planting_date", "first_harvest", "last_harvest", "uprooting_date",
        F.datediff("first_harvest", "planting_date").alias("days_to_first_harvest"),
        "harvest_yield", "line_count",
    )


def crop_maturity_stats(tables) -> DataFrame:
    """Days from planting to first harvest per crop name: count, min, max, mean and exact median."""
    rows = crop_cycle_timeline(tables).where(F.col("days_to_first_harvest") >= 0)
    stats = rows.groupBy("crop").agg(
        F.count(F.lit(1)).cast("bigint").alias("cycles"),
        F.min("days_to_first_harvest").cast("int").alias("min_days"),
        F.max("days_to_first_harvest").cast("int").alias("max_days"),
        F.avg("days_to_first_harvest").alias("avg_days"),
    )
    median = exact_median(rows, ["crop"], "days_to_first_harvest", "median_days")
    joined = stats.join(median, stats["crop"].eqNullSafe(median["crop"]), "left").drop(median["crop"])
    return joined.select("crop", "cycles", "min_days", "max_days", "avg_days", "median_days")


def first_harvest_curve(tables, as_of=None) -> DataFrame:
    """Share of each crop's plantings that still wait for their first harvest after so many days.

    Cycles without a harvest count as waiting until they are uprooted, or until ``as_of``, and then leave the
    count of those at risk (the Kaplan-Meier estimate), so slow crops don't look faster than they are. A cycle is reduced
    to its distinct days and actions before they are put in order, and a crop to one row per number of days.
    """
    day = as_of_column(as_of)
    lines = filter_active(tables.event_lines).where(
        F.col("event_id").isNotNull() & (F.col("start_date") <= day) & F.col("action_type").isin(PLANTING, HARVESTING, UPROOTING))
    days = lines.select("event_id", "start_date", "action_type").distinct()
    planted = F.min(F.when(F.col("action_type") == PLANTING, F.col("start_date"))).over(Window.partitionBy("event_id"))
    later = days.withColumn("planted_on", planted).where(F.col("start_date") >= F.col("planted_on"))

    def first(action):
        return F.min(F.when(F.col("action_type") == action, F.col("start_date")))

    waits = later.groupBy("event_id", "planted_on").agg(first(HARVESTING).alias("harvest"), first(UPROOTING).alias("uprooting")).select(
        "event_id", F.col("harvest").isNotNull().cast("int").alias("_harvested"),
        F.datediff(F.coalesce("harvest", "uprooting", day), "planted_on").alias("days"))
    counts = waits.join(cycle_crops(tables), "event_id", "left").groupBy("crop", "days").agg(
        F.count(F.lit(1)).alias("_ended"), F.sum("_harvested").cast("bigint").alias("harvested"))
    crop = Window.partitionBy("crop")
    at_risk = counts.withColumn("at_risk", F.sum("_ended").over(crop.orderBy(F.desc("days"))).cast("bigint")).where("harvested > 0")
    curve = at_risk.withColumn("share_waiting", F.product(1 - F.col("harvested") / F.col("at_risk")).over(crop.orderBy("days")))
    median = F.min(F.when(F.col("share_waiting") <= 0.5 + 1e-9, F.col("days"))).over(crop)
    return curve.select("crop", "days", "at_risk", "harvested", "share_waiting", median.alias("median_days"))


def batch_land_condition(tables) -> DataFrame:
    """Each preparation batch with the newest survey of its cycle's land on its day or before."""
    found = newest_before(tables.land_prep_batches, tables.land_surveys, "event_id", "prepared_on", "surveyed_on", "survey_id")
    return found.select(
        "batch_id", "event_id", "prepared_on", "ready_for_planting", "newest.survey_id", "newest.surveyed_on",
        F.datediff("prepared_on", "newest.surveyed_on").alias("survey_age_days"), "newest.weed_cover", "newest.soil_moisture", "newest.ground")


def planted_cycles(tables) -> DataFrame:
    """Cycles on a known partition with a dated live planting: ``event_id, partition_id, planted_on``."""
    plantings = filter_action(filter_active(tables.event_lines), PLANTING).where(F.col("start_date").isNotNull())
    first = plantings.groupBy("event_id").agg(F.min("start_date").alias("planted_on"))
    cycles = tables.farm_events.where(F.col("partition_id").isNotNull()).select("event_id", "partition_id", "crop_id")
    return cycles.join(first, "event_id")


def crop_rotation_history(tables) -> DataFrame:
    """Cycles per partition in planting order, with the preceding cycle's crop and gap in days.

    A partition may hold very many cycles, so the order is built per planting day first (see
    ``day_ordered_positions``); no window ever holds all of a partition's cycles.
    """
    cycles = planted_cycles(tables).join(crops_side(tables.crops, ("crop_id", "crop")), "crop_id", "left")
    ordered = day_ordered_positions(cycles.select("partition_id", "event_id", "crop", "planted_on"), "partition_id", "planted_on", "event_id", ("crop",))
    return ordered.select(
        "partition_id", "event_id", "crop", "planted_on", "seq", "previous_crop",
        F.datediff("planted_on", "previous_day").alias("days_since_previous"),
    )


def crop_sequence_yield(tables) -> DataFrame:
    """Harvest per area of each crop after each preceding crop on the same partition.

    Counts cycles with a preceding cycle, at least one harvest line and a partition with an area.
    """
    rotations = crop_rotation_history(tables).where(F.col("seq") > 1)
    zero = F.lit(0).cast(SUM_TYPE)
    harvest = harvest_lines(tables).groupBy("event_id").agg(F.sum(F.coalesce("total_yield", zero)).alias("y"))
    areas = tables.company_map.where(F.col("area") > 0).select(F.col("id").alias("partition_id"), "area")
    out = rotations.join(harvest, "event_id").join(areas, "partition_id").groupBy("previous_crop", "crop").agg(
        F.count(F.lit(1)).cast("bigint").alias("cycles"),
        F.sum("area").cast(SUM_TYPE).alias("total_area"),
        F.sum("y").cast(SUM_TYPE).alias("total_yield"),
    )
    return out.withColumn("yield_per_area", F.col("total_yield").cast("double") / F.col("total_area").cast("double"))


def duplicate_cycle_candidates(tables, max_days: int = 7) -> DataFrame:
    """Pairs of cycles of one crop on one partition planted at most ``max_days`` apart.

    Planting days are cut into stretches of ``max_days``; the later cycle of a pair meets only those
    planted in its own stretch or the one before, so a crop's distant cycles are never compared.
    """
    cycles = planted_cycles(tables).where(F.col("crop_id").isNotNull())
    stretch = F.floor(F.unix_date("planted_on") / max(1, max_days))
    earlier = cycles.select("partition_id", "crop_id", F.col("event_id").alias("a"), F.col("planted_on").alias("a_day"), stretch.alias("stretch"))
    later = cycles.select("partition_id", "crop_id", F.col("event_id").alias("b"), F.col("planted_on").alias("b_day"),
                          F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    apart = F.datediff("b_day", "a_day")
    pairs = earlier.join(later, ["partition_id", "crop_id", "stretch"]).where(
        apart.between(0, max_days) & ((apart > 0) & (F.col("a") != F.col("b")) | (F.col("a") < F.col("b"))))
    return pairs.select(F.least("a", "b").alias("event_id"), F.greatest("a", "b").alias("other_event_id"),
                        "partition_id", "crop_id", apart.alias("days_apart"))


def _label_and_crop(tables) -> DataFrame:
    dims = cycle_dimension(tables, with_crop=False).select("event_id", "block_label")
    return dims.join(cycle_crops(tables), "event_id", "left")


def cycle_stage_snapshot(tables, as_of=None) -> DataFrame:
    """The stage each cycle has reached on ``as_of`` and how many days ago it got there.

    The latest dated standard action wins; on one day the later stage in the order nursery,
    planting, harvesting, uprooting wins (``max`` of a (day, stage rank) struct).
    """
    day = as_of_column(as_of)
    lines = filter_active(tables.event_lines).where(
        F.col("event_id").isNotNull() & (F.col("start_date") <= day) & F.col("action_type").isin(list(STANDARD_ACTIONS))
    )
    rank = F.array_position(F.array(*[F.lit(a) for a in STANDARD_ACTIONS]), F.col("action_type"))
    latest = lines.groupBy("event_id").agg(F.max(F.struct("start_date", rank.alias("r"), "action_type")).alias("m"))
    out = latest.join(_label_and_crop(tables), "event_id", "left")
    return out.select(
        "event_id", "block_label", "crop",
        F.col("m.action_type").alias("stage"),
        F.col("m.start_date").alias("stage_date"),
        F.datediff(day, F.col("m.start_date")).alias("days_since"),
    )


def stale_cycles(tables, as_of=None, idle_days: int = 60) -> DataFrame:
    """Cycles idle for more than ``idle_days`` on ``as_of`` that were never uprooted."""
    day = as_of_column(as_of)
    lines = filter_active(tables.event_lines).where(F.col("event_id").isNotNull() & (F.col("start_date") <= day))
    per_cycle = lines.groupBy("event_id").agg(
        F.max("start_date").alias("last_activity"),
        F.max(F.when(F.col("action_type") == UPROOTING, 1).otherwise(0)).alias("_uprooted"),
    )
    stale = per_cycle.where((F.col("_uprooted") == 0) & (F.datediff(day, F.col("last_activity")) > idle_days))
    out = stale.join(_label_and_crop(tables), "event_id", "left")
    return out.select("event_id", "block_label", "crop", "last_activity", F.datediff(day, F.col("last_activity")).alias("idle_days"))


def cycle_spans(tables) -> DataFrame:
    """Day span of each cycle on a known partition: first to last dated live line, both included."""
    lines = filter_active(tables.event_lines).where(F.col("start_date").isNotNull())
    spans = lines.groupBy("event_id").agg(F.min("start_date").alias("span_start"), F.max("start_date").alias("span_end"))
    cycles = tables.farm_events.where(F.col("partition_id").isNotNull()).select("event_id", "partition_id")
    return cycles.join(spans, "event_id")


def partition_overlaps(tables) -> DataFrame:
    """Per partition: cycles with a span, pairs of spans sharing a day and the peak concurrency."""
    profile = overlap_profile(cycle_spans(tables), "partition_id")
    return profile.select("partition_id", F.col("spans").alias("cycles"), "overlap_pairs", "max_concurrent")


def partition_utilization_by_year(tables) -> DataFrame:
    """Share of each calendar year a partition was occupied by at least one cycle."""
    merged = merge_spans(cycle_spans(tables), "partition_id")
    days = days_per_year(merged, "partition_id")
    in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return days.select(
        "partition_id",
        F.col("year").cast("int"),
        F.col("days").alias("occupied_days"),
        in_year.cast("int").alias("days_in_year"),
        (F.col("days") / in_year).cast("double").alias("utilization"),
    )


def partition_fallow_periods(tables) -> DataFrame:
    """Stretches of days in which a partition lay free between its crop cycles."""
    ordered = Window.partitionBy("partition_id").orderBy("span_start")
    gaps = merge_spans(cycle_spans(tables), "partition_id").select(
        "partition_id",
        F.date_add(F.lag("span_end").over(ordered), 1).alias("free_from"),
        F.date_sub("span_start", 1).alias("free_to"),
    ).withColumn("free_days", F.datediff("free_to", "free_from") + 1).where("free_days > 0")
    labels = tables.company_map.join(tables.farm_blocks.select("block_id", "block_name"), "block_id", "left").select(
        F.col("id").alias("partition_id"), block_label("block_name", "partition_name").alias("block_label"))
    return gaps.join(labels, "partition_id", "left").select("partition_id", "block_label", "free_from", "free_to", "free_days")


def prep_batch_lead_time(tables) -> DataFrame:
    """Days each preparation batch came before its cycle's first live planting."""
    plantings = filter_action(filter_active(tables.event_lines), PLANTING)
    first = plantings.groupBy("event_id").agg(F.min("start_date").alias("planting_date")).where(F.col("planting_date").isNotNull())
    batches = tables.land_prep_batches.where(F.col("event_id").isNotNull() & F.col("prepared_on").isNotNull())
    out = batches.join(first, "event_id")
    return out.select(
        "batch_id", "event_id", "planting_date", "prepared_on",
        F.datediff("planting_date", "prepared_on").alias("lead_days"),
        "ready_for_planting",
        clearance_status("ready_for_planting").alias("status"),
    )


def land_area_by_crop_year(tables) -> DataFrame:
    """Distinct partitions planted per crop name and year, and their total area (each once)."""
    plantings = filter_action(filter_active(tables.event_lines), PLANTING).where(F.col("start_date").isNotNull())
    per_cycle = plantings.select("event_id", calendar_year("start_date").alias("year")).distinct()
    cycles = tables.farm_events.select("event_id", "partition_id", "crop_id")
    partitions = tables.company_map.select(F.col("id").alias("partition_id"), "area")
    placed = per_cycle.join(cycles, "event_id").join(partitions, "partition_id")
    named = placed.join(crops_side(tables.crops, ("crop_id", "crop")), "crop_id", "left")
    distinct = named.select("crop", "year", "partition_id", "area").distinct()
    return distinct.groupBy("crop", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("partitions"),
        F.sum("area").cast(SUM_TYPE).alias("planted_area"),
    ).withColumn("year", F.col("year").cast("int"))


def upcoming_work_plan(tables, as_of=None, horizon_days: int = 28) -> DataFrame:
    """Planned field work after ``as_of`` up to ``horizon_days`` ahead, per day, label and action."""
    day = as_of_column(as_of)
    lines = live_lines(tables).where(
        (F.col("start_date") > day) & (F.col("start_date") <= F.date_add(day, horizon_days)) & F.col("action_type").isNotNull()
    )
    per_cycle = lines.groupBy("start_date", "event_id", "action_type").agg(F.count(F.lit(1)).alias("n"))
    labels = cycle_dimension(tables, with_crop=False).select("event_id", "block_label")
    joined = per_cycle.join(labels, "event_id", "left")
    return joined.groupBy("start_date", "block_label", "action_type").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count_distinct("event_id").cast("bigint").alias("cycles")
    )


def activity_volume_by_week(tables) -> DataFrame:
    """Live lines, distinct cycles and yield per ISO week (Monday) and raw action."""
    lines = live_lines(tables).where(F.col("start_date").isNotNull()).withColumn("week_start", iso_monday("start_date"))
    return lines.groupBy("week_start", "action_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("event_id").cast("bigint").alias("cycles"),
        F.sum("total_yield").cast(SUM_TYPE).alias("total_yield"),
    )


def approx_distinct_cycles_per_week(tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cycles with live activity per calendar week (HyperLogLog++).

    Copies of a line do not change a distinct count, so no de-duplication shuffle is needed.
    """
    lines = filter_active(tables.event_lines).where(F.col("event_id").isNotNull() & F.col("start_date").isNotNull())
    lines = lines.select(calendar_year("start_date").alias("year"), calendar_week("start_date").alias("week"), "event_id")
    return lines.groupBy("year", "week").agg(F.approx_count_distinct("event_id", rsd).cast("bigint").alias("cycles"))


def weekly_cycle_sketches(tables, log_registers: int = 13) -> DataFrame:
    """One mergeable sketch per ISO week (named by its Monday) of the cycles with live activity in it."""
    lines = filter_active(tables.event_lines).where(F.col("event_id").isNotNull() & F.col("start_date").isNotNull())
    return lines.groupBy(iso_monday("start_date").alias("week")).agg(F.hll_sketch_agg("event_id", log_registers).alias("cycles"))


def cycles_per_week_span(sketches: DataFrame) -> DataFrame:
    """Approximate distinct cycles between any two active weeks, from the weekly sketches alone.

    Each week's sketch goes to every first week before it, where a running union answers all last weeks in
    one pass. The work depends on the number of weeks, not on the lines. The standard error is about 1.2 percent.
    """
    weeks = F.array(*(F.lit(row.week) for row in sketches.select("week").collect())).cast("array<date>")
    spans = sketches.withColumn("first_week", F.explode(F.filter(weeks, lambda first: first <= F.col("week"))))
    union = F.hll_union_agg("cycles").over(Window.partitionBy("first_week").orderBy("week"))
    return spans.select("first_week", F.col("week").alias("last_week"), F.hll_sketch_estimate(union).alias("cycles"))


def frequent_crop_sequences(tables, min_share: float = 0.1, min_partitions: int = 5) -> DataFrame:
    """Orders of two or more crops that many partitions follow, other crops between them allowed.

    A sequence is listed when at least ``min_partitions`` and at least ``min_share`` of all partitions with
    named crops follow it. PrefixSpan grows frequent sequences only, over one row of crop names per partition.
    """
    named = planted_cycles(tables).join(crops_side(tables.crops, ("crop_id", "crop")), "crop_id").where(F.col("crop").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct("planted_on", "event_id", "crop")))
    histories = named.groupBy("partition_id").agg(F.transform(ordered, lambda cycle: F.array(cycle["crop"])).alias("sequence"))
    histories = histories.select("sequence").persist(StorageLevel.DISK_ONLY)
    partitions = histories.count()
    needed = max(min_partitions, math.ceil(round(min_share * partitions, 6)), 1)
    # Half a partition less, so that rounding never asks for one more than needed.
    miner = PrefixSpan(minSupport=min(1.0, (needed - 0.5) / max(1, partitions)), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(histories).where((F.size("sequence") > 1) & (F.col("freq") >= needed))
    return found.select(F.flatten("sequence").alias("crops"), F.col("freq").alias("partitions"), (F.col("freq") / F.lit(max(1, partitions))).alias("share"))


def approx_active_partitions_per_month(tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct partitions with live activity per calendar month (HyperLogLog++)."""
    lines = filter_active(tables.event_lines).where(F.col("start_date").isNotNull())
    per_cycle = lines.select(F.trunc("start_date", "month").alias("month_start"), "event_id").distinct()
    cycles = tables.farm_events.where(F.col("partition_id").isNotNull()).select("event_id", "partition_id")
    joined = per_cycle.join(cycles, "event_id")
    return joined.groupBy("month_start").agg(F.approx_count_distinct("partition_id", rsd).cast("bigint").alias("partitions"))


def readiness_by_block(tables) -> DataFrame:
    """Ready and not-ready preparation batches per block (NULL block for broken links)."""
    per_cycle = tables.land_prep_batches.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ready_for_planting") == 1, 1)).alias("ready"),
    )
    places = cycle_dimension(tables, with_crop=False).select("event_id", "block_id", "block_name")
    joined = per_cycle.join(places, "event_id", "left")
    return joined.groupBy("block_id").agg(
        F.max("block_name").alias("block_name"),
        F.sum("n").cast("bigint").alias("batches"),
        F.sum("ready").cast("bigint").alias("ready_batches"),
        (F.sum("n") - F.sum("ready")).cast("bigint").alias("not_ready_batches"),
        F.count("event_id").cast("bigint").alias("cycles"),
    )
