"""Token ids in files of patched frame-of-reference blocks.

A file is a Parquet table whose rows are runs of whole documents. In a run, every 128 ids form a
block: the block's smallest id is subtracted, the differences are packed at a width that fits nine of
ten of them, and the others stand whole in a list of exceptions. An index of block starts lets a
reader decode any block on its own.

Layout of a run, little-endian: number of ids (u32); per block its start in the packed bytes (u32),
smallest id (u32), number of exceptions before it (u32) and width (u8), each as one array; packed
differences, most significant bit first; exceptions as places (u32) and values (u32).
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.tokens import packer

BLOCK = 128
FITTING = 0.9
IDS_PER_RUN = 1 << 16


def encode_ids(ids: np.ndarray) -> bytes:
    """Pack 32-bit ids into blocks."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    padded = np.zeros(blocks * BLOCK, dtype=np.uint32)
    padded[:count] = ids
    padded[count:] = ids[-1] if count else 0
    padded = padded.reshape(blocks, BLOCK)
    least = padded.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = padded - least[:, None]
    rank = int(FITTING * (BLOCK - 1))
    width = np.frexp(np.partition(rest, rank, axis=1)[:, rank].astype(float))[1].astype(np.uint8) if blocks else np.zeros(0, np.uint8)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(starts[-1], dtype=np.uint8)
    for own in np.unique(width[width > 0]).tolist():
        rows = np.flatnonzero(width == own)
        bits = np.unpackbits(rest[rows].astype(">u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2)[:, :, 32 - own :]
        packed[starts[rows, None] + np.arange(own * (BLOCK // 8))] = np.packbits(bits.reshape(len(rows), -1), axis=1)
    large = (rest.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    places = np.flatnonzero(large)
    before = np.concatenate([[0], np.cumsum(large.sum(axis=1))])[:-1]
    parts = (np.array([count]), starts[:-1], least, before)
    return b"".join([*(part.astype("<u4").tobytes() for part in parts), width.tobytes(), packed.tobytes(),
                     places.astype("<u4").tobytes(), padded.reshape(-1)[places].astype("<u4").tobytes()])


def decode_ids(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """Ids of the blocks from ``first_block`` up to ``last_block``, or of all."""
    count = int(np.frombuffer(data, "<u4", 1)[0])
    blocks = -(-count // BLOCK)
    starts, least, before = np.frombuffer(data, "<u4", 3 * blocks, 4).reshape(3, blocks).astype(np.int64)
    width = np.frombuffer(data, np.uint8, blocks, 4 + 12 * blocks)
    body = 4 + 13 * blocks
    size = int(starts[-1]) + int(width[-1]) * (BLOCK // 8) if blocks else 0
    packed = np.frombuffer(data, np.uint8, size, body)
    places, values = np.frombuffer(data, "<u4", offset=body + size).reshape(2, -1)
    last = blocks if last_block is None else min(last_block, blocks)
    ids = np.repeat(least[first_block:last], BLOCK).reshape(-1, BLOCK)
    for own in np.unique(width[first_block:last]).tolist():
        rows = np.flatnonzero(width[first_block:last] == own)
        if own:
            raw = np.unpackbits(packed[starts[first_block + rows, None] + np.arange(own * (BLOCK // 8))], axis=1)
            bits = np.zeros((len(rows), BLOCK, 32), dtype=np.uint8)
            bits[:, :, 32 - own :] = raw.reshape(len(rows), BLOCK, own)
            ids[rows] += np.packbits(bits, axis=2).view(">u4")[:, :, 0]
    ids = ids.reshape(-1)
    own = slice(int(before[first_block]) if first_block < blocks else len(places), int(before[last]) if last < blocks else len(places))
    ids[places[own] - first_block * BLOCK] = values[own]
    return ids[: min(count, last * BLOCK) - first_block * BLOCK].astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize whole documents and write their ids below ``path`` in ascending order of ``doc_id``.

    A null or empty text is the end id alone. Rows without an id come first; repeated ids follow
    each other. The files are in order by the column ``part``, and their runs by ``run``.
    """
    def encode(batches):
        from pyspark import TaskContext

        part, tokens, run, before = TaskContext.get().partitionId(), packer(tokenizer), 0, 0
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        size = 0

        def flush():
            nonlocal run, before, size
            data = encode_ids(np.frombuffer(b"".join(texts), dtype="<u4"))
            lengths = [len(text) // 4 for text in texts]
            row = pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([run], pa.int32()), pa.array([before], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                names=["part", "run", "before", "n_ids", "doc_ids", "lengths", "data"],
            )
            run, before, size = run + 1, before + size, 0
            doc_ids.clear()
            texts.clear()
            return row

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                doc_ids.append(doc_id)
                texts.append(tokens.pack(text, end_id))
                size += len(texts[-1]) // 4
                if size >= IDS_PER_RUN:
                    yield flush()
        if texts:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(
        encode, "part int, run int, before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, data binary"
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents in the files below ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the number of ids of all documents before it. The ids are decoded from the blocks.
    """
    runs = spark.read.parquet(path)
    # One row per file, so a single window over all of them stays small.
    totals = runs.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_offset"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["data"]).astype("<u4").tobytes()
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(lengths),
                     pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    placed = runs.join(F.broadcast(offsets), "part").select("doc_ids", "lengths", "data", (F.col("before") + F.col("_offset")).alias("first"))
    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
