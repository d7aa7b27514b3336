"""Versioned report outputs with an append-only manifest.

A report is never overwritten in place. Each run writes its output to a new folder
``<root>/<name>/run=<run_id>/`` and, only after every output of the run is written, appends one
row per output to ``<root>/_manifest`` (a small Parquet table). Readers take the newest
committed run of each name. So a run that fails half-way leaves the previous outputs readable and
whole, a rerun simply commits a newer version, and nothing is ever deleted by the library (old
versions are left to the storage's retention rules).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("fmt", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

# Written and read with these, every text comes back as it was: outer white space, quotes,
# backslashes and line breaks included, and NULL apart from the empty text.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# A text that looks like the mark for NULL gets one more backslash in the file, which reading takes off again.
NULL_LIKE, ESCAPED = r"\A\\+N\z", r"\A\\\\+N\z"


def _texts(df: DataFrame, change) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    return df.select(*(change(c).alias(name) if name in texts else c for name, c in zip(df.columns, columns)))


def escape_null_texts(df: DataFrame) -> DataFrame:
    return _texts(df, lambda c: F.when(c.rlike(NULL_LIKE), F.concat(F.lit("\\"), c)).otherwise(c))


def restore_null_texts(df: DataFrame) -> DataFrame:
    return _texts(df, lambda c: F.when(c.rlike(ESCAPED), F.substring(c, F.lit(2), F.length(c))).otherwise(c))


def new_run_id() -> str:
    """A sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


@dataclass(frozen=True)
class Written:
    name: str
    run_id: str
    path: str
    fmt: str
    part: str | None = None


def write_output(
    df: DataFrame,
    root: str,
    name: str,
    run_id: str,
    fmt: str = "parquet",
    headers: list[str] | None = None,
    partition_by: list[str] | None = None,
    part: str | None = None,
) -> Written:
    """Write ``df`` as a new version of output ``name`` (not yet visible to readers).

    ``headers`` renames the columns for export (CSV files always carry a header line). Row order
    is kept: a sorted DataFrame is written as range-partitioned files in order.
    """
    path = f"{root.rstrip('/')}/{name}/run={run_id}"
    out = df.toDF(*headers) if headers else df
    if fmt == "csv":
        out = escape_null_texts(out)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt}")
    return Written(name, run_id, path, fmt, part)


def read_written(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Read one written version back."""
    if fmt == "csv":
        return restore_null_texts(spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path))
    return spark.read.parquet(path)


def commit(spark: SparkSession, root: str, written: list[Written]) -> None:
    """Make the written outputs visible, all at once, by appending their manifest rows."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(w.name, w.run_id, w.path, w.fmt, w.part, now) for w in written]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_manifest")


def publish(spark: SparkSession, root: str, outputs: dict[str, DataFrame], fmt: str = "parquet") -> None:
    """Write several outputs and make them visible together, replacing their earlier versions."""
    run_id = new_run_id()
    commit(spark, root, [write_output(df, root, name, run_id, fmt) for name, df in outputs.items()])


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """All committed outputs under ``root`` (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/_manifest")
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST_SCHEMA)


def latest(spark: SparkSession, root: str, name: str) -> list:
    """Manifest rows of the newest committed version of ``name``, one per part."""
    m = manifest(spark, root).where(F.col("name") == name)
    newest = m.groupBy(F.coalesce("part", F.lit("")).alias("_p")).agg(F.max_by(F.struct("path", "fmt", "part"), "run_id").alias("v"))
    return [r["v"] for r in newest.collect()]


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the newest committed version of output ``name`` (every part of it)."""
    versions = latest(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no committed output {name} under {root}")
    frames = []
    for v in sorted(versions, key=lambda v: v["part"] or ""):
        frames.append(read_written(spark, v["path"], v["fmt"]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def committed_parts(spark: SparkSession, root: str, name: str) -> set[str]:
    """Parts of ``name`` (such as dates of a backfill) that have a committed version."""
    m = manifest(spark, root).where((F.col("name") == name) & F.col("part").isNotNull())
    return {r["part"] for r in m.select("part").distinct().collect()}
