"""Weekly activity sums maintained from the stream of newly keyed lines.

The stream applies the calendar's filters, drops line ids already seen (keyed state, so a line
delivered again counts once), joins the static cycle dimension and sums by the weekly keys.
Aggregation state is keyed by group, and there is no watermark: a line keyed months late still
updates its week. Each micro-batch publishes the groups it changed to an ``UpdateLog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.dates import month_name_of
from furrow.functions.labels import NURSERY
from furrow.operators.calendar import SUM_TYPE, WEEKLY_KEYS
from furrow.operators.filters import exclude_actions, filter_active, filter_from_year_start
from furrow.operators.joins import cycle_dimension
from furrow.operators.lines import with_date_parts
from furrow.streaming.common import UpdateLog, use_rocksdb_state


def weekly_activity_updates(lines: DataFrame, tables, as_of=None) -> DataFrame:
    """Streaming weekly activity groups (update mode) from a stream of lines."""
    live = exclude_actions(filter_from_year_start(filter_active(lines), as_of), [NURSERY])
    once = live.select("line_id", "event_id", "start_date", "action_type", "total_yield").dropDuplicates(["line_id"])
    enriched = with_date_parts(once).join(cycle_dimension(tables), "event_id", "left")
    keys = [k for k in WEEKLY_KEYS if k != "month_name"] + ["month"]
    sums = enriched.groupBy(*keys).agg(F.sum("total_yield").cast(SUM_TYPE).alias("total_yield"))
    return sums.withColumn("month_name", month_name_of("month")).select(*WEEKLY_KEYS, "total_yield")


def weekly_log(target: str) -> UpdateLog:
    return UpdateLog(f"{target.rstrip('/')}/weekly_activity", WEEKLY_KEYS)


def start_weekly_activity(
    lines: DataFrame, tables, target: str, checkpoint: str, as_of=None, available_now: bool = False
) -> StreamingQuery:
    """Start the stream; groups updated by each batch are appended to ``target``'s log."""
    use_rocksdb_state(lines.sparkSession)
    log = weekly_log(target)
    writer = (
        weekly_activity_updates(lines, tables, as_of)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log.publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_weekly_activity(spark, target: str) -> DataFrame:
    """The published weekly activity table as of the last batch."""
    return weekly_log(target).current(spark)
