"""Dimension joins of the farm schema.

The link chain is ``event_lines.event_id -> farm_events.event_id``,
``farm_events.partition_id -> company_map.id``, ``company_map.block_id -> farm_blocks.block_id``
and ``farm_events.crop_id -> crops.crop_id``. Every join is a left join: orphan lines and broken
links survive with NULL attributes.

Scale notes. No dimension is broadcast by hint; Spark broadcasts one only when its size estimate
(or adaptive execution's runtime statistics) is under the broadcast threshold, and otherwise
sort-merge joins it with skewed partitions split. Callers aggregate the lines before
joining them to the cycle dimension wherever the report allows, so one hot cycle collapses to a
few rows before any shuffle on ``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.labels import block_label

def crops_side(crops: DataFrame, columns=("crop_id", "crop", "color_code")) -> DataFrame:
    """The crop dimension's columns; Spark broadcasts it while its size allows."""
    return crops.select(*columns)


def join_partitions(df: DataFrame, company_map: DataFrame) -> DataFrame:
    """Left join a cycle to its partition (``partition_id = company_map.id``)."""
    m = company_map.select(
        F.col("id").alias("_partition_key"),
        F.col("block_id").alias("_map_block_id"),
        "partition_name",
        "area",
    )
    return df.join(m, df["partition_id"] == m["_partition_key"], "left").drop("_partition_key")


def join_blocks(df: DataFrame, farm_blocks: DataFrame) -> DataFrame:
    """Left join a partition to its block; ``block_id`` is NULL unless the block exists."""
    b = farm_blocks.select(F.col("block_id").alias("_block_key"), "block_name")
    out = df.join(b, df["_map_block_id"] == b["_block_key"], "left")
    return out.withColumnRenamed("_block_key", "block_id").drop("_map_block_id")


def join_crops(df: DataFrame, crops: DataFrame) -> DataFrame:
    """Left join for the crop name and colour."""
    return df.join(crops_side(crops), "crop_id", "left")


def cycle_dimension(tables, with_crop: bool = True, with_place: bool = True) -> DataFrame:
    """One row per crop cycle with everything the reports show about it.

    Columns: ``event_id, partition_id, crop_id`` and, with ``with_place``, ``block_id`` (set only
    when the block exists), ``block_name, partition_name, block_label, area``; with
    ``with_crop``, ``crop, color_code``.
    """
    cycles = tables.farm_events.select("event_id", "partition_id", "crop_id")
    if with_place:
        cycles = join_blocks(join_partitions(cycles, tables.company_map), tables.farm_blocks)
        cycles = cycles.withColumn("block_label", block_label("block_name", "partition_name"))
    if with_crop:
        cycles = join_crops(cycles, tables.crops)
    return cycles


def join_cycles(lines: DataFrame, cycles: DataFrame) -> DataFrame:
    """Left join lines (or per-cycle aggregates of lines) to the cycle dimension."""
    return lines.join(cycles, "event_id", "left")


# A key is hot when it holds at least this share of all rows, so at most 200 keys are.
HOT_SHARE = 0.005
SALTS = 64


def salted_join(large: DataFrame, small: DataFrame, key: str, row_id: str, probe: DataFrame | None = None,
                hot_share: float = HOT_SHARE) -> DataFrame:
    """Left join ``large`` to ``small`` on ``key`` with the rows of hot keys spread over many tasks.

    Rows whose key is hot or NULL get a salt from a hash of ``row_id``; the hot rows of ``small`` are
    repeated once per salt. ``probe`` (default ``large``) is the frame whose rows decide which keys
    are hot, such as the plain scan behind ``large``. The choice never changes the result.
    """
    counted = (large if probe is None else probe).select(key)
    total = counted.agg(F.count(F.lit(1))).scalar()
    hot = counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # At most 1 / hot_share rows, so they fit every task.
    hot = F.broadcast(hot.where(F.col("_rows") >= total * hot_share).select(key, F.lit(True).alias("_hot")))
    salt = F.pmod(F.xxhash64(row_id), F.lit(SALTS)).cast("int")
    left = large.join(hot, key, "left").withColumn("_salt", F.when(F.col("_hot") | F.col(key).isNull(), salt).otherwise(0))
    repeats = F.sequence(F.lit(0), F.when(F.col("_hot"), SALTS - 1).otherwise(0))
    right = small.join(hot, key, "left").withColumn("_salt", F.explode(repeats))
    return left.drop("_hot").join(right.drop("_hot"), [key, "_salt"], "left").drop("_salt")


def batch_flags(land_prep_batches: DataFrame) -> DataFrame:
    """Per cycle: ``batch_count`` and ``flags``, the distinct readiness values of its batches.

    Collapsing batches to one row per cycle before joining keeps the join one-to-one; the flag
    set is bounded by the few distinct flag values. NULL flags are kept (inside a struct).
    """
    return land_prep_batches.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.collect_set(F.struct("ready_for_planting")).alias("flags"),
    )


def join_prep_batches(df: DataFrame, land_prep_batches: DataFrame) -> DataFrame:
    """Left join every preparation batch flag of the row's cycle.

    One output row per distinct readiness value of the cycle's batches; a cycle without batches
    gives one row with a NULL flag and ``batch_count`` 0.
    """
    per_cycle = batch_flags(land_prep_batches)
    out = df.join(per_cycle, "event_id", "left")
    return (
        out.withColumn("_flag", F.explode_outer("flags"))
        .withColumn("ready_for_planting", F.col("_flag.ready_for_planting"))
        .withColumn("batch_count", F.coalesce("batch_count", F.lit(0)).cast("bigint"))
        .drop("flags", "_flag")
    )
