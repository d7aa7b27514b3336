"""Data-quality reports: validation, de-duplication, integrity and spelling profiles.

The raw tables are dirty on purpose of being operational extracts: re-delivered line copies,
dangling ids, NULL names, case and spacing variants, colours in mixed forms. The reports make
each kind visible without repairing anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.labels import STANDARD_ACTIONS, block_label, name_key
from furrow.operators.joins import salted_join
from furrow.operators.lines import distinct_lines
from furrow.operators.matching import nearest_text
from furrow.plans.legend import color_per_crop
from furrow.functions.labels import fill_color

LINE_RULES = ["repeated_line", "missing_cycle", "missing_date", "missing_action", "negative_yield"]


def line_checks(tables) -> DataFrame:
    """One row per line id with ``copies`` and the list ``reasons`` of rules it breaks.

    Copies are equal in every column, so the first copy stands for the line. Cycle existence is
    checked per distinct cycle id, then joined back: the lookup shuffles one row per cycle.
    """
    per_line = tables.event_lines.groupBy("line_id", "event_id", "start_date", "action_type", "total_yield").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies")
    )
    known = tables.farm_events.select("event_id").distinct().withColumn("_known", F.lit(True))
    checked = salted_join(per_line, known, "event_id", "line_id", probe=tables.event_lines)
    rules = [
        F.when(F.col("copies") > 1, F.lit("repeated_line")),
        F.when(F.col("event_id").isNull() | F.col("_known").isNull(), F.lit("missing_cycle")),
        F.when(F.col("start_date").isNull(), F.lit("missing_date")),
        F.when(F.col("action_type").isNull(), F.lit("missing_action")),
        F.when(F.col("total_yield") < 0, F.lit("negative_yield")),
    ]
    return checked.select("line_id", "copies", F.filter(F.array(*rules), lambda r: r.isNotNull()).alias("reasons"))


def validate_event_lines(tables) -> DataFrame:
    """One row per (line id, broken rule) with the line's number of copies."""
    checks = line_checks(tables)
    return checks.select("line_id", F.explode("reasons").alias("reason"), "copies")


def accepted_lines(tables) -> DataFrame:
    """Lines breaking no rule but repetition, one row per line id, as stored."""
    checks = line_checks(tables).where(F.size(F.filter("reasons", lambda r: r != "repeated_line")) == 0)
    return distinct_lines(tables.event_lines).join(checks.select("line_id"), "line_id", "left_semi")


def quarantined_lines(tables) -> DataFrame:
    """Lines as stored with each rule they break and their number of copies."""
    return distinct_lines(tables.event_lines).join(validate_event_lines(tables), "line_id")


def validation_counts(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines per rule."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def dedupe_event_lines(tables) -> DataFrame:
    """Each line once, all columns as stored."""
    return distinct_lines(tables.event_lines)


# Links of the farm schema: (child table, column, parent table, column).
LINKS = [
    ("event_lines", "event_id", "farm_events", "event_id"),
    ("land_prep_batches", "event_id", "farm_events", "event_id"),
    ("farm_events", "partition_id", "company_map", "id"),
    ("company_map", "block_id", "farm_blocks", "block_id"),
    ("farm_events", "crop_id", "crops", "crop_id"),
    ("crops_yield_project", "crop_id", "crops", "crop_id"),
]


def link_report(child: DataFrame, column: str, parent: DataFrame, parent_column: str, name: str) -> DataFrame:
    """Rows, NULL references, dangling references and dangling values of one link.

    The child is reduced to (value, rows) map-side, so a hot value costs one row in the join.
    """
    values = child.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_column).alias("v")).distinct().withColumn("_found", F.lit(True))
    joined = values.join(parents, "v", "left")
    dangling = F.col("v").isNotNull() & F.col("_found").isNull()
    return joined.agg(
        F.lit(name).alias("link"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling_refs"),
        F.count(F.when(dangling, 1)).cast("bigint").alias("dangling_values"),
    )


def referential_integrity_report(tables) -> DataFrame:
    """Missing and dangling references along every link of the farm schema."""
    parts = [
        link_report(getattr(tables, child), column, getattr(tables, parent), parent_column, f"{child}.{column}->{parent}.{parent_column}")
        for child, column, parent, parent_column in LINKS
    ]
    return reduce(DataFrame.unionByName, parts)


def label_collisions(tables) -> DataFrame:
    """Partition labels carried by more than one partition (the calendar merges them)."""
    named = tables.company_map.join(tables.farm_blocks.select("block_id", "block_name"), "block_id").where(
        F.col("block_name").isNotNull() & F.col("partition_name").isNotNull()
    )
    labelled = named.withColumn("block_label", block_label("block_name", "partition_name"))
    return labelled.groupBy("block_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("partitions"),
        F.count_distinct("block_id").cast("bigint").alias("blocks"),
        F.count_distinct("area").cast("bigint").alias("distinct_areas"),
    ).where(F.col("partitions") > 1)


def crop_name_variants(tables) -> DataFrame:
    """Crop names that differ only in case, spacing or Unicode form, grouped by their key.

    The key is computed by a vectorised helper over the crop list (a fixed, small table).
    """
    crops = tables.crops.where(F.col("crop").isNotNull()).withColumn("name_key", name_key("crop"))
    return crops.groupBy("name_key").agg(
        F.count_distinct("crop").cast("bigint").alias("spellings"),
        F.count(F.lit(1)).cast("bigint").alias("crop_ids"),
    ).where((F.col("spellings") > 1) | (F.col("crop_ids") > 1))


def crop_color_conflicts(tables) -> DataFrame:
    """Crop names whose rows disagree on colour, with the colour the legend lookup picks."""
    colour = F.nullif(F.upper(F.translate("color_code", "#", "")), F.lit(""))
    named = tables.crops.where(F.col("crop").isNotNull())
    named = named.withColumn("crop", F.when(F.col("crop") == "", "N/A").otherwise(F.col("crop")))
    counts = named.groupBy("crop").agg(
        (F.count_distinct(colour) + F.max(F.when(colour.isNull(), 1).otherwise(0))).cast("bigint").alias("colours")
    ).where(F.col("colours") > 1)
    chosen = color_per_crop(tables.crops).select("crop", fill_color("color_code").alias("chosen_fill_hex"))
    return counts.join(chosen, "crop", "left")


def late_lines_report(tables) -> DataFrame:
    """Per month keyed: lines, lines keyed 30+ days late, lines keyed ahead, and the largest lag."""
    lines = distinct_lines(tables.event_lines.select("line_id", "start_date", "recorded_at")).where(
        F.col("recorded_at").isNotNull() & F.col("start_date").isNotNull()
    )
    lag = F.datediff(F.to_date("recorded_at"), F.col("start_date"))
    keyed = lines.select(F.trunc(F.to_date("recorded_at"), "month").alias("month_start"), lag.alias("lag"))
    return keyed.groupBy("month_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("lag") >= 30, 1)).cast("bigint").alias("late_lines"),
        F.count(F.when(F.col("lag") < 0, 1)).cast("bigint").alias("early_lines"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def action_type_profile(tables) -> DataFrame:
    """Every stored action spelling with its row counts, trimmed upper-case form and standing."""
    a = F.col("action_type")
    per_action = tables.event_lines.groupBy("action_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("is_active") == 1, 1)).cast("bigint").alias("live_rows"),
    )
    return per_action.select(
        "action_type", "rows", "live_rows",
        F.upper(F.regexp_replace(a, r"^\s+|\s+$", "")).alias("normalized"),
        F.coalesce(a.isin(list(STANDARD_ACTIONS)), F.lit(False)).alias("is_standard"),
    )


def action_type_corrections(tables) -> DataFrame:
    """The standard action that each other spelling stands for, with the live lines and yield it hides."""
    a = F.col("action_type")
    odd = tables.event_lines.where(a.isNotNull() & ~a.isin(list(STANDARD_ACTIONS)))
    lines = odd.select("line_id", "action_type", "total_yield", (F.coalesce("is_active", F.lit(0)) == 1).alias("live")).distinct()
    spellings = lines.groupBy("action_type").agg(
        F.count(F.when(F.col("live"), 1)).cast("bigint").alias("live_lines"),
        F.sum(F.when(F.col("live"), F.col("total_yield"))).cast("decimal(28,2)").alias("live_yield"),
    ).withColumn("compared", F.upper(F.regexp_replace(a, r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")))
    standard = tables.event_lines.sparkSession.createDataFrame([(action,) for action in STANDARD_ACTIONS], "standard_action string")
    found = nearest_text(spellings.select("compared").distinct(), "compared", standard, "standard_action")
    return spellings.join(found, "compared").select("action_type", "standard_action", "edits", "live_lines", "live_yield")


def block_partition_inventory(tables) -> DataFrame:
    """Per block: partitions, unnamed partitions, total area and names shared within the block."""
    m = tables.company_map
    unnamed = F.col("partition_name").isNull() | (F.regexp_replace("partition_name", r"^\s+|\s+$", "") == "")
    per_name = m.groupBy("block_id", "partition_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(unnamed, 1)).alias("unnamed"),
        F.sum("area").alias("area"),
    )
    per_block = per_name.groupBy("block_id").agg(
        F.sum("n").alias("partitions"),
        F.sum("unnamed").alias("unnamed_partitions"),
        F.sum("area").cast("decimal(28,2)").alias("total_area"),
        F.count(F.when(F.col("partition_name").isNotNull() & (F.col("n") > 1), 1)).alias("shared_names"),
    )
    out = tables.farm_blocks.join(per_block, "block_id", "left")
    return out.select(
        "block_id", "block_name",
        F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
        F.coalesce("unnamed_partitions", F.lit(0)).cast("bigint").alias("unnamed_partitions"),
        "total_area",
        F.coalesce("shared_names", F.lit(0)).cast("bigint").alias("shared_names"),
    )


def table_counts(tables) -> DataFrame:
    """Rows read and rows with a NULL first column, per table."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count(F.when(F.col(df.columns[0]).isNull(), 1)).cast("bigint").alias("null_first_column"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
