"""Plantings matched with the preparation batches done shortly before them, while both keep arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.labels import PLANTING, clearance_status

MAX_DAYS = 120
# Both streams come in order of their days. Rows of the day that a stream has reached are not late yet.
SAME_DAY = "1 day"


def planting_batches(lines: DataFrame, batches: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Pairs of a live planting and a batch of its cycle done on its day or up to ``max_days`` before.

    Either stream may run ahead. The time limit lets Spark forget a row once the other stream has
    passed all days that could match it. A line delivered again gives no further pairs.
    """
    plantings = lines.where((F.col("is_active") == 1) & (F.col("action_type") == PLANTING) & F.col("event_id").isNotNull()).select(
        "line_id", F.col("event_id").alias("planted_event"), F.col("start_date").cast("timestamp").alias("planted_at"), "start_date")
    once = plantings.where("start_date IS NOT NULL").withWatermark("planted_at", SAME_DAY).dropDuplicates(["line_id", "planted_at"])
    prepared = batches.where("event_id IS NOT NULL AND prepared_on IS NOT NULL").select(
        "batch_id", "event_id", F.col("prepared_on").cast("timestamp").alias("prepared_at"), "prepared_on", "ready_for_planting"
    ).withWatermark("prepared_at", SAME_DAY)
    near = (F.col("planted_event") == F.col("event_id")) & (F.col("planted_at") >= F.col("prepared_at")) & (
        F.col("planted_at") <= F.col("prepared_at") + F.expr(f"INTERVAL {int(max_days)} DAYS"))
    return once.join(prepared, near).select(
        "line_id", "batch_id", "event_id", "start_date", "prepared_on", F.datediff("start_date", "prepared_on").alias("lead_days"),
        clearance_status("ready_for_planting").alias("status"))
