"""Activity lines stored so that a search by date alone, or by cycle alone, opens only part of the files.

Lines are ordered along a space-filling curve: the bits of a line's rank by date and of its rank by cycle
take turns in one number, and each file holds one range of it. So a file covers a short span of both. A small
table beside the files keeps each file's spans, and a search reads only files whose spans fit.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.sources.schemas import SCHEMAS
from furrow.sources.sinks import commit, new_run_id, read_output, write_output

RANK_BITS = 8
LEAST_FILES = 64
LINES_PER_FILE = 4_000_000


def along_curve(lines: DataFrame) -> DataFrame:
    """``lines`` dealt into ranges of the curve over ``start_date`` and ``event_id``, one partition per file."""
    shares = [i / 2**RANK_BITS for i in range(1, 2**RANK_BITS)]
    measured = {"_day": F.unix_date("start_date"), "_cycle": F.col("event_id")}
    cuts = lines.agg(F.count(F.lit(1)).alias("lines"), *(F.percentile_approx(c, shares).alias(name) for name, c in measured.items())).first()
    inner = [sorted({float(cut) for cut in cuts[name] or [0]}) for name in measured]
    ranks = Bucketizer(inputCols=list(measured), outputCols=["_day_rank", "_cycle_rank"], handleInvalid="keep",
                       splitsArray=[[-math.inf, *values, math.inf] for values in inner])
    ranked = ranks.transform(lines.withColumns(measured))
    bits = [F.shiftleft(F.shiftright(F.col(rank).cast("int"), bit).bitwiseAND(1), 2 * bit + place)
            for bit in range(RANK_BITS + 1) for place, rank in enumerate(("_cycle_rank", "_day_rank"))]
    curve = bits[0]
    for bit in bits[1:]:
        curve = curve.bitwiseOR(bit)
    files = max(LEAST_FILES, math.ceil(cuts.lines / LINES_PER_FILE))
    # The line id splits even a single busy cycle and day.
    dealt = ranked.withColumn("_curve", curve).repartitionByRange(files, "_curve", "start_date", "event_id", "line_id")
    return dealt.select(*lines.columns)


def store_lines(tables, target: str) -> DataFrame:
    """Write every line with all its columns under ``target``; return the stored files' spans."""
    spark, run_id = tables.event_lines.sparkSession, new_run_id()
    stored = write_output(along_curve(tables.event_lines), target, "event_lines", run_id)
    files = spark.read.schema(SCHEMAS["event_lines"]).parquet(stored.path).groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("start_date").alias("min_date"), F.max("start_date").alias("max_date"),
        F.min("event_id").alias("min_event_id"), F.max("event_id").alias("max_event_id"))
    # One row per file, so one task can number them.
    numbered = files.withColumn("file_no", F.row_number().over(Window.orderBy("path")))
    spans = write_output(numbered, target, "event_line_files", run_id)
    commit(spark, target, [stored, spans])
    return read_output(spark, target, "event_line_files")


def find_lines(spark: SparkSession, target: str, day: dt.date | None = None, event_id: int | None = None) -> DataFrame:
    """Stored lines of one day, of one cycle, or of one cycle on one day; files that cannot hold any stay closed."""
    files, fits = read_output(spark, target, "event_line_files"), F.lit(True)
    if day is not None:
        files, fits = files.where(F.lit(day).between(F.col("min_date"), F.col("max_date"))), fits & (F.col("start_date") == F.lit(day))
    if event_id is not None:
        files, fits = files.where(F.lit(event_id).between(F.col("min_event_id"), F.col("max_event_id"))), fits & (F.col("event_id") == event_id)
    paths = [row.path for row in files.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], SCHEMAS["event_lines"])
    return spark.read.schema(SCHEMAS["event_lines"]).parquet(*paths).where(fits)
