"""Interval operators over day spans, computed by sweeping start and end events.

Pairs of overlapping spans are counted without forming the pairs: when the starts and ends of
one key's spans are swept in day order (starts before ends on the same day, since spans include
both days), each start overlaps exactly the spans active just before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlap_profile(spans: DataFrame, key: str, start: str = "span_start", end: str = "span_end") -> DataFrame:
    """Per ``key``: ``spans`` (count), ``overlap_pairs`` and ``max_concurrent``.

    Starts and ends are first counted per (key, day, kind) map-side, so the sweep window of a key
    holds at most two rows per calendar day however many spans the key has. On a day with ``n``
    starts and ``a`` spans active before them, the starts add ``n * a + n * (n - 1) / 2`` pairs
    and reach ``a + n`` concurrent spans.
    """
    events = (
        spans.select(
            key,
            F.explode(
                F.array(
                    F.struct(F.col(start).alias("day"), F.lit(0).alias("kind")),
                    F.struct(F.col(end).alias("day"), F.lit(1).alias("kind")),
                )
            ).alias("e"),
        )
        .groupBy(key, "e.day", "e.kind")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    delta = F.when(F.col("kind") == 0, F.col("n")).otherwise(-F.col("n"))
    w = Window.partitionBy(key).orderBy("day", "kind")
    swept = events.withColumn("_after", F.sum(delta).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = swept.where(F.col("kind") == 0).withColumn("_before", F.col("_after") - F.col("n"))
    return starts.groupBy(key).agg(
        F.sum("n").cast("bigint").alias("spans"),
        F.sum(F.expr("n * _before + n * (n - 1) div 2")).cast("bigint").alias("overlap_pairs"),
        F.max("_after").cast("bigint").alias("max_concurrent"),
    )


def merge_spans(spans: DataFrame, key: str, start: str = "span_start", end: str = "span_end") -> DataFrame:
    """Union of each key's spans as disjoint spans (``span_start``, ``span_end``).

    Spans sharing a start day are nested, so each (key, start) keeps only its latest end,
    reduced map-side; the window of a key then holds at most one row per calendar day. A span
    opens a new island when it starts after every earlier span of the key has ended.
    """
    firsts = spans.groupBy(key, F.col(start).alias("s")).agg(F.max(end).alias("e"))
    w = Window.partitionBy(key).orderBy("s")
    reach = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = firsts.withColumn("_new", F.when(reach.isNull() | (F.col("s") > reach), 1).otherwise(0))
    islands = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return islands.groupBy(key, "_island").agg(F.min("s").alias("span_start"), F.max("e").alias("span_end")).drop("_island")


def days_per_year(spans: DataFrame, key: str) -> DataFrame:
    """Days of each calendar year inside the (disjoint) spans of each key: ``key, year, days``."""
    years = spans.select(
        key, "span_start", "span_end",
        F.explode(F.sequence(F.year("span_start"), F.year("span_end"))).alias("year"),
    )
    first = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    last = F.make_date(F.col("year"), F.lit(12), F.lit(31))
    days = F.datediff(F.least(F.col("span_end"), last), F.greatest(F.col("span_start"), first)) + 1
    return years.groupBy(key, "year").agg(F.sum(days).cast("int").alias("days"))
