"""Shared pieces of the streaming jobs: the line stream and per-batch publication.

State lives in the query's checkpoint (source offsets and operator state); on a cluster the
checkpoint must be on shared storage, which ``furrow.session.checkpoint_root`` reads from the
session. The RocksDB state store keeps large keyed state (such as every line id seen) on local
disk with its changes checkpointed, rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.schemas import SCHEMAS
from furrow.sources.sinks import commit, latest, new_run_id, write_output
from furrow.sources.tables import conform

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store for queries started from now on, unless one is chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_table_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The stream of a farm table's rows appended as files under ``path``, typed and renamed."""
    reader = spark.readStream.schema(SCHEMAS[table]).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.load(path), table)


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The stream of activity lines appended as files under ``path``, typed and renamed."""
    return read_table_stream(spark, path, "event_lines", files_per_batch, fmt)


class UpdateLog:
    """A table of updated rows, with one folder of rows per micro-batch.

    ``publish`` is a ``foreachBatch`` function; a replayed batch adds the same rows again,
    which readers collapse. ``current`` returns, per key, the row from the latest batch: the
    table as it stands after the last published batch. Every ``batches_per_base`` batches the whole
    table is stored as well, so a read takes that and the few batches after it, however long the stream runs.
    """

    def __init__(self, path: str, keys: list[str], batches_per_base: int = 100):
        self.path = path.rstrip("/")
        self.keys = keys
        self.batches_per_base = batches_per_base

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.path}/changes/batch_id={batch_id}")
        if (batch_id + 1) % self.batches_per_base == 0:
            spark = batch.sparkSession
            base = write_output(self.current(spark), self.path, "base", new_run_id(), part=str(batch_id))
            commit(spark, self.path, [base])

    def current(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(f"{self.path}/changes").withColumn("batch_id", F.col("batch_id").cast("long"))
        bases = latest(spark, self.path, "base")
        if bases:
            base = max(bases, key=lambda b: int(b["part"]))
            whole = spark.read.parquet(base["path"]).withColumn("batch_id", F.lit(int(base["part"])).cast("long"))
            log = log.where(F.col("batch_id") > int(base["part"])).unionByName(whole)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
