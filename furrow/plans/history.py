"""Backfill of the land-preparation report over a list of past report dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.dates import calendar_week, calendar_year, display_date, week_year_label
from furrow.functions.labels import PLANTING, clearance_status
from furrow.operators.filters import filter_action, filter_active
from furrow.plans.land_prep import planting_rows
from furrow.sources.sinks import commit, committed_parts, manifest, new_run_id, write_output

HISTORY_SCHEMA = T.StructType([
    T.StructField("as_of", T.DateType()),
    T.StructField("block_label", T.StringType()),
    T.StructField("crop", T.StringType()),
    T.StructField("planting_date", T.StringType()),
    T.StructField("planting_week_year", T.StringType()),
    T.StructField("status", T.StringType()),
])


def _dates(as_of_dates) -> list[dt.date]:
    out = []
    for d in as_of_dates:
        out.append(dt.date.fromisoformat(d) if isinstance(d, str) else d)
    return sorted(set(out))


def land_prep_history(tables, as_of_dates, days: int = 7) -> DataFrame:
    """Every land-preparation report row for each date in ``as_of_dates``, with that date.

    One pass for all dates: each planting row is repeated for the report dates whose look-back
    window contains it (``start_date >= as_of - days``), chosen from the literal date list.
    """
    dates = _dates(as_of_dates)
    if not dates:
        return tables.event_lines.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    lines = tables.event_lines.select("event_id", "start_date", "action_type", "is_active")
    lines = filter_action(filter_active(lines), PLANTING).where(F.col("start_date") >= F.date_sub(F.lit(min(dates)), days))
    rows = planting_rows(tables, lines)
    covering = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: F.col("start_date") >= F.date_sub(d, days))
    per_date = rows.withColumn("as_of", F.explode(covering))
    return per_date.select(
        "as_of",
        "block_label",
        "crop",
        display_date("start_date").alias("planting_date"),
        week_year_label(calendar_week("start_date"), calendar_year("start_date")).alias("planting_week_year"),
        clearance_status("ready_for_planting").alias("status"),
    )


def backfill_land_prep(tables, as_of_dates, target: str, days: int = 7, rerun=()) -> list[dt.date]:
    """Write the history under ``target``, one committed part per date.

    Dates already committed are skipped unless listed in ``rerun``; a rerun commits a newer
    version of just those dates. Returns the dates written by this call.
    """
    spark = tables.event_lines.sparkSession
    done = committed_parts(spark, target, "land_prep_history")
    rerun = {d.isoformat() for d in _dates(rerun)}
    todo = [d for d in _dates(as_of_dates) if d.isoformat() not in done or d.isoformat() in rerun]
    if not todo:
        return []
    run_id = new_run_id()
    rows = land_prep_history(tables, todo, days)
    w = write_output(rows, target, "land_prep_history", run_id, "parquet", partition_by=["as_of"])
    commit(spark, target, [type(w)(w.name, w.run_id, w.path, w.fmt, d.isoformat()) for d in todo])
    return todo


def read_land_prep_history(spark: SparkSession, target: str) -> DataFrame:
    """The newest committed rows of every backfilled date."""
    m = manifest(spark, target).where(F.col("name") == "land_prep_history")
    newest = m.groupBy("part").agg(F.max_by("path", "run_id").alias("path")).collect()
    frames = []
    for r in newest:
        data = spark.read.schema(HISTORY_SCHEMA).parquet(r["path"])
        frames.append(data.where(F.col("as_of") == F.lit(dt.date.fromisoformat(r["part"]))))
    out = spark.createDataFrame([], HISTORY_SCHEMA)
    for f in frames:
        out = out.unionByName(f)
    return out
