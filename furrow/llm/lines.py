"""Lines that many documents share, counted exactly and looked up through cuckoo filters.

A line's key is its text without outer white space and in lower case (A-Z only), kept as a 128-bit
digest. ``LineIndex`` holds an exact table of how many documents have each key, and per shard of keys
a cuckoo filter of the common ones. Both take additions and removals of documents, so removing what
was added restores the earlier index.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.llm.common import free_name, parts_for, saved
from furrow.operators.joins import HOT_SHARE, SALTS, salted_join

BLANKS = b" \t\n\r\x0b\x0c"
KEYS_PER_SHARD = 1_000_000
ROWS_PER_GROUP = 200_000


def line_keys(text: str | None) -> list[bytes | None]:
    """Digest per line of a text; None for a line without any visible character."""
    keys = (line.strip(BLANKS).lower() for line in (text or "").encode("utf-8", "replace").split(b"\n"))
    return [hashlib.blake2b(key, digest_size=16).digest() if key else None for key in keys]


class CuckooFilter:
    """Set of digests in buckets of four 16-bit fingerprints; a further table is added when one is full."""

    BUCKETS, SLOTS, KICKS = 4096, 4, 200

    def __init__(self, packed: bytes = b""):
        self.tables = np.frombuffer(packed, dtype=np.uint16).reshape(-1, self.BUCKETS, self.SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.tables.tobytes()

    @classmethod
    def places(cls, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and both buckets of digests; the last bytes are used, the first choose the shard."""
        parts = np.frombuffer(b"".join(keys), dtype=np.uint32).reshape(-1, 4)
        prints = np.maximum(parts[:, 3] & 0xFFFF, 1).astype(np.uint16)
        first = parts[:, 2].astype(np.int64) % cls.BUCKETS
        return prints, first, cls.other(first, prints)

    @classmethod
    def other(cls, bucket, fingerprint):
        return bucket ^ (np.multiply(fingerprint, 0x5BD1, dtype=np.int64) % cls.BUCKETS)

    def insert(self, keys: list[bytes]) -> None:
        for fingerprint, first, second in zip(*self.places(keys)) if keys else ():
            if not any(self._put(table, fingerprint, first, second) for table in self.tables[-1:]):
                self.tables = np.concatenate([self.tables, np.zeros((1, self.BUCKETS, self.SLOTS), np.uint16)])
                self._put(self.tables[-1], fingerprint, first, second)

    def _put(self, table: np.ndarray, fingerprint: int, first: int, second: int) -> bool:
        for bucket in (first, second):
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = fingerprint
                return True
        moves, bucket = [], second
        for kick in range(self.KICKS):
            slot = kick % self.SLOTS
            moves.append((bucket, slot, table[bucket, slot]))
            fingerprint, table[bucket, slot] = table[bucket, slot], fingerprint
            bucket = int(self.other(bucket, fingerprint))
            free = np.flatnonzero(table[bucket] == 0)
            if len(free):
                table[bucket, free[0]] = fingerprint
                return True
        for bucket, slot, fingerprint in reversed(moves):
            table[bucket, slot] = fingerprint
        return False

    def delete(self, keys: list[bytes]) -> None:
        """Remove digests that were inserted before."""
        for fingerprint, first, second in zip(*self.places(keys)) if keys else ():
            for bucket in (first, second):
                held = np.argwhere(self.tables[:, bucket] == fingerprint)
                if len(held):
                    self.tables[held[-1][0], bucket, held[-1][1]] = 0
                    break

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """True for every digest held and, rarely, for another one."""
        if not keys:
            return np.zeros(0, dtype=bool)
        prints, first, second = self.places(keys)
        found = np.zeros(len(keys), dtype=bool)
        for table in self.tables:
            found |= ((table[first] == prints[:, None]) | (table[second] == prints[:, None])).any(axis=1)
        return found


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``key`` of every different line of every document."""
    def keys(batches):
        for batch in batches:
            found = [set(line_keys(text)) - {None} for text in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(own) for own in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array([key for own in found for key in own], pa.binary())],
                names=["doc_id", "key"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(keys, "doc_id bigint, key binary")


def _shard(shards: int):
    return F.pmod(F.conv(F.hex(F.substring("key", 1, 7)), 16, 10).cast("bigint"), F.lit(shards)).cast("int")


@dataclass(frozen=True)
class LineIndex:
    """How many documents have each line, and filters of the lines that at least ``least`` have."""

    least: int
    shards: int
    #: ``key``, ``documents``
    counts: DataFrame
    #: ``shard``, ``filter``
    filters: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, least: int) -> LineIndex:
        """Index the rows of ``document_lines``."""
        spark = lines.sparkSession
        counted = saved(lines.groupBy("key").agg(F.count(F.lit(1)).alias("documents")))
        empty = cls(least, parts_for(counted.count(), KEYS_PER_SHARD), spark.createDataFrame([], counted.schema),
                    spark.createDataFrame([], "shard int, filter binary"))
        return empty._changed(counted)

    def add(self, lines: DataFrame) -> LineIndex:
        return self._changed(lines.groupBy("key").agg(F.count(F.lit(1)).alias("documents")))

    def remove(self, lines: DataFrame) -> LineIndex:
        """Take back documents that were added before."""
        return self._changed(lines.groupBy("key").agg((-F.count(F.lit(1))).alias("documents")))

    def _changed(self, changes: DataFrame) -> LineIndex:
        both = self.counts.select("key", "documents", F.col("documents").alias("_before")).unionByName(
            changes.select("key", "documents", F.lit(0).cast("bigint").alias("_before")))
        merged = saved(both.groupBy("key").agg(F.sum("documents").alias("documents"), F.sum("_before").alias("_before")))
        was, now = F.col("_before") >= self.least, F.col("documents") >= self.least
        crossing = merged.where(was != now).select(_shard(self.shards).alias("shard"), "key", now.alias("common"))

        def update(key, held, changed):
            own = CuckooFilter(b"".join(held.column("filter").to_pylist()))
            common = changed.column("common").to_numpy(zero_copy_only=False)
            keys = changed.column("key").to_pylist()
            own.delete([k for k, c in zip(keys, common) if not c])
            own.insert([k for k, c in zip(keys, common) if c])
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "filter": pa.array([own.to_bytes()], pa.binary())})

        filters = self.filters.groupBy("shard").cogroup(crossing.groupBy("shard")).applyInArrow(update, self.filters.schema)
        return LineIndex(self.least, self.shards, merged.where("documents > 0").drop("_before"), saved(filters))

    def common(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose key at least ``least`` documents have.

        Rows meet their shard's filter in groups of bounded size, however often a line occurs; the
        exact table then settles what passes.
        """
        sizes = self.counts.groupBy(_shard(self.shards).alias("shard")).agg(
            F.greatest(F.lit(1), F.ceil(F.sum("documents") / ROWS_PER_GROUP)).cast("int").alias("_groups"))
        filters = self.filters.join(sizes, "shard").withColumn("_group", F.explode(F.sequence(F.lit(0), F.col("_groups") - 1))).drop("_groups")
        rows = lines.withColumn("shard", _shard(self.shards)).join(sizes, "shard").withColumn(
            "_group", F.pmod(F.xxhash64("doc_id", "key"), "_groups").cast("int")).drop("_groups")

        def probe(held, asked):
            own = CuckooFilter(b"".join(held.column("filter").to_pylist()))
            return asked.select(["doc_id", "key"]).filter(pa.array(own.contains(asked.column("key").to_pylist())))

        passed = filters.groupBy("shard", "_group").cogroup(rows.groupBy("shard", "_group")).applyInArrow(probe, "doc_id bigint, key binary")
        # At most 1 / HOT_SHARE lines are this frequent, so they fit every task. Their rows are spread over salts.
        hot = F.col("documents") >= self.counts.agg(F.sum("documents")).scalar() * HOT_SHARE
        common = self.counts.where(F.col("documents") >= self.least)
        salts = F.explode(F.sequence(F.lit(0), F.when(hot, SALTS - 1).otherwise(0)))
        salt = F.when(F.col("_hot"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).otherwise(0)
        dealt = passed.join(F.broadcast(common.where(hot).select("key", F.lit(True).alias("_hot"))), "key", "left").withColumn("_salt", salt)
        return dealt.join(common.select("key", salts.alias("_salt")), ["key", "_salt"]).select("doc_id", "key")


def drop_common_lines(docs: DataFrame, least: int = 10, keep_one: bool = False) -> DataFrame:
    """Drop lines that at least ``least`` documents have, comparing them by their keys.

    Returns ``docs`` with those lines gone from ``text``, and with ``n_lines`` before and ``n_dropped``
    in place of any such columns. Without ``keep_one`` a common line goes from every document; with
    it, the document with the smallest id keeps its own. Blank lines always stay. A null text is one
    empty line. Rows that repeat count as documents of their own and lose the same lines.
    """
    docs = docs.drop("n_lines", "n_dropped")
    lines = saved(document_lines(docs))
    common = LineIndex.of(lines, least).common(lines)
    if keep_one:
        common = saved(common)
        keeper = common.groupBy("key").agg(F.min("doc_id").alias("_keeper"))
        common = salted_join(common, keeper, "key", "doc_id").where("doc_id > _keeper")
    id_name, keys_name = free_name(docs, "id"), free_name(docs, "keys")
    dropped = common.groupBy(F.col("doc_id").alias(id_name)).agg(F.collect_set("key").alias(keys_name))
    place = docs.columns.index("text")

    def drop(batches):
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column(keys_name).to_pylist()):
                rows = kept = (text or "").split("\n")
                if keys:
                    keys = set(keys)
                    kept = [row for row, key in zip(rows, line_keys(text)) if key not in keys]
                texts.append("\n".join(kept))
                totals.append(len(rows))
                gone.append(len(rows) - len(kept))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(totals, pa.int64()), pa.array(gone, pa.int64())], names=[*batch.schema.names[:-1], "n_lines", "n_dropped"])

    schema = T.StructType(docs.schema.fields).add("n_lines", "long").add("n_dropped", "long")
    return docs.join(dropped, docs.doc_id.eqNullSafe(dropped[id_name]), "left").drop(id_name).mapInArrow(drop, schema)
