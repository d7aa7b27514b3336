"""Helpers shared by the corpus operators: table access, sizing and connected components."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and return the stored rows.

    Later steps then depend on files that every executor can read, not on earlier tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/furrow-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as keep it apart from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def parts_for(rows: int, rows_per_part: int) -> int:
    """Number of partitions or groups that keep each near ``rows_per_part`` rows."""
    return max(1, math.ceil(rows / rows_per_part))


def group_tiles(df: DataFrame, key: str, row_id: str, rows_per_tile: int) -> DataFrame:
    """Prepare rows that share ``key`` for comparison in groups of bounded size.

    Rows whose key nobody else has are dropped, as they have nothing to be compared with. A key
    with more than ``rows_per_tile`` rows is dealt into tiles, and each row goes to every pair of
    tiles that holds its own, so each pair of rows meets in some group. Adds ``tile``, the row's own
    tile, ``group``, a 64-bit id of the key and pair of tiles, and ``home``, true in just one of the
    groups where a tile's rows meet each other.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    own = F.pmod(F.xxhash64(row_id, F.lit(7)), F.col("_tiles")).cast("int")
    return (
        df.join(sizes, key)
        .withColumn("_tiles", F.ceil(F.col("_n") / rows_per_tile).cast("int"))
        .withColumn("tile", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
        # With several tiles, the pair of a tile with itself is covered by its other pairs.
        .where("_tiles = 1 OR _other <> tile")
        .withColumn("home", F.expr("_tiles = 1 OR _other = (tile + 1) % _tiles"))
        .withColumn("group", F.xxhash64(key, F.least("tile", "_other"), F.greatest("tile", "_other")))
        .drop("_n", "_tiles", "_other")
    )


def map_groups(df: DataFrame, key: str, function: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each ``key``, many small groups to a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finish() -> list[pa.RecordBatch]:
            result = function(pa.Table.from_batches(held)) if held else None
            held.clear()
            return result.to_batches() if result is not None else []

        for batch in batches:
            keys = batch.column(key).to_numpy()
            bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for first, last in zip(bounds[:-1], bounds[1:]):
                if held and last > first and held[-1].column(key)[0].as_py() != keys[first]:
                    yield from finish()
                if last > first:
                    held.append(batch.slice(first, last - first))
        yield from finish()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges`` (``a``, ``b``), as (``node``, ``component``).

    Alternates two steps until nothing changes: every node ties its larger neighbours, then its
    smaller ones, to the smallest node it knows. Work per step is a few aggregations and joins
    over the edges, and the number of steps grows with the logarithm of the longest chain. Edges
    with a null end and loops are ignored.
    """
    links = saved(edges.select("a", "b").where("a <> b").distinct())
    before = None
    while True:
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after[0] == 0 or after == before:
            break
        before = after
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.unionByName(root.withColumnRenamed("m", "b")).where("a <> b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
