"""The crop legend kept current as lines stream in.

Per crop name the state holds the (crop id, colour) of the highest crop id seen among the crops
of live lines; ``max`` is insensitive to repeats and order, so copies and late lines need no
special handling. State is bounded by the crop list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.functions.labels import crop_or_placeholder, fill_color
from furrow.operators.joins import crops_side
from furrow.streaming.common import UpdateLog, use_rocksdb_state


def legend_updates(lines: DataFrame, tables) -> DataFrame:
    live = lines.where(F.col("is_active") == 1).select("event_id")
    crops = live.join(tables.farm_events.select("event_id", "crop_id"), "event_id").join(crops_side(tables.crops), "crop_id")
    named = crops.where(F.col("crop").isNotNull()).withColumn("crop", crop_or_placeholder("crop"))
    picked = named.groupBy("crop").agg(F.max(F.struct("crop_id", "color_code")).alias("m"))
    return picked.select("crop", fill_color(F.col("m.color_code")).alias("fill_hex"))


def legend_log(target: str) -> UpdateLog:
    return UpdateLog(f"{target.rstrip('/')}/crop_legend", ["crop"])


def start_crop_legend(lines: DataFrame, tables, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    use_rocksdb_state(lines.sparkSession)
    writer = (
        legend_updates(lines, tables)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(legend_log(target).publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_crop_legend(spark, target: str) -> DataFrame:
    return legend_log(target).current(spark).orderBy("crop")
