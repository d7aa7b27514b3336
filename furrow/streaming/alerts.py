"""Alerts raised once per line: late keying and plantings on unprepared land.

Both write to a file sink in append mode: with the checkpoint, each micro-batch's files are
committed exactly once, and the de-duplication state on ``line_id`` makes a line that arrives
again (also after a restart) produce no second alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.labels import PLANTING
from furrow.streaming.common import use_rocksdb_state

LATE_DAYS = 30


def late_line_alerts(lines: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Lines keyed ``late_days`` or more after the day they describe, each line once."""
    lag = F.datediff(F.to_date("recorded_at"), F.col("start_date"))
    late = lines.where(lag >= late_days).select("line_id", "event_id", "start_date", "recorded_at", lag.alias("lag_days"))
    return late.dropDuplicates(["line_id"])


def unprepared_plantings(lines: DataFrame, tables) -> DataFrame:
    """Live plantings whose cycle has no batch with land ready, each line once."""
    batches = tables.land_prep_batches.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.max(F.when(F.col("ready_for_planting") == 1, 1).otherwise(0)).alias("_ready"),
    )
    plantings = lines.where((F.col("is_active") == 1) & (F.col("action_type") == PLANTING)).select("line_id", "event_id", "start_date")
    once = plantings.dropDuplicates(["line_id"])
    joined = once.join(batches, "event_id", "left")
    flagged = joined.where(F.coalesce(F.col("_ready"), F.lit(0)) == 0)
    return flagged.select("line_id", "event_id", "start_date", F.coalesce("batch_count", F.lit(0)).cast("bigint").alias("batch_count"))


def start_to_files(alerts: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append alerts to Parquet files under ``path``, exactly once per batch."""
    use_rocksdb_state(alerts.sparkSession)
    writer = alerts.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
