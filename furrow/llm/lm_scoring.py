"""Stupid-backoff language-model scores of documents from the corpus's own n-gram counts.

Documents are tokenized and stored in blocks. Each block lists its distinct n-grams with their counts, dealt by
hash into buckets; a bucket adds up the counts of its n-grams over all blocks and answers each block how often
other blocks have them. The scores of a block's documents are sums over these counts. A document's own n-grams
are taken off first, so its score says how well the rest of the corpus predicts it.

Between the steps, the n-grams of a block and bucket travel as one sorted, compressed array. Answers keep its order,
so they need not name the n-grams again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import parts_for, saved
from furrow.llm.tokens import packer

TOKENS_PER_BLOCK = 1_000_000
GRAMS_PER_BUCKET = 4_000_000
BACKOFF = 0.4
# Odd, so that multiplying by it gives every n-gram its own hash.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def packed(numbers: np.ndarray) -> bytes:
    """Compress whole numbers from 0 on: first their lowest bytes, then the next, up to the mostly empty highest."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


def token_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of whole documents: ``block``, ``doc_ids``, ``lengths`` and compressed ``ids``."""
    tokens_per_block = TOKENS_PER_BLOCK

    def encode(batches):
        from pyspark import TaskContext

        tokens, number = packer(tokenizer), TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0

        def row():
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            if ids.max() > 0xFFFE:
                raise ValueError("the tokenizer's vocabulary must fit 16 bits")
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(text) // 4 for text in texts]], pa.list_(pa.int64())), pa.array([packed(ids)], pa.binary())],
                names=["block", "doc_ids", "lengths", "ids"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                doc_ids.append(doc_id)
                texts.append(tokens.pack(text, end_id))
                size += len(texts[-1]) // 4
                if size >= tokens_per_block:
                    yield row()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if texts:
            yield row()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode, "block bigint, doc_ids array<bigint>, lengths array<bigint>, ids binary")


def hashed_grams(ids: np.ndarray, inside: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` tokens that end at each place with ``n - 1`` tokens of its document before it.

    ``inside`` is each token's place in its document. Different n-grams have different hashes, below 2 ** (16 * n).
    """
    grams = ids.astype(np.uint64)
    for back in range(1, n):
        grams[back:] += ids[:-back].astype(np.uint64) << np.uint64(16 * back)
    return (grams[inside >= n - 1] * SPREAD) & np.uint64(2 ** (16 * n) - 1)


def bucket_bounds(grams: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """Where each bucket's part of the sorted hashes starts, and the end of the last one."""
    edges = [(bucket << 16 * n) // buckets for bucket in range(buckets)]
    return np.append(np.searchsorted(grams, np.array(edges, dtype=np.uint64)), len(grams))


def places_in_documents(lengths: list[int]) -> np.ndarray:
    sizes = np.array(lengths)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def block_counts(ids: np.ndarray, lengths: list[int], elsewhere: list[np.ndarray]) -> list[np.ndarray]:
    """How often other documents have the n-gram that ends at each token, for each length of n-gram.

    ``elsewhere`` holds other blocks' counts of this block's distinct n-grams, in the order of their hashes.
    """
    inside, document = places_in_documents(lengths), np.repeat(np.arange(len(lengths)), lengths)
    counts = []
    for n, others in enumerate(elsewhere, start=1):
        found = np.zeros(len(ids), dtype=np.int64)
        _, place, times = np.unique(hashed_grams(ids, inside, n), return_inverse=True, return_counts=True)
        total = (others.astype(np.int64) + times)[place]
        # What occurs once in all, its own document has.
        repeated = total > 1
        own = place[repeated] * len(lengths) + document[inside >= n - 1][repeated]
        _, place, times = np.unique(own, return_inverse=True, return_counts=True)
        found[np.flatnonzero(inside >= n - 1)[repeated]] = total[repeated] - times[place]
        counts.append(found)
    return counts


def block_scores(counts: list[np.ndarray], lengths: list[int], tokens: int) -> np.ndarray:
    """Mean log score per token of each document of a block against the other documents."""
    rest = np.maximum(1, tokens - np.repeat(lengths, lengths))
    # A token that no other document has counts as half a token.
    score = np.log(np.maximum(counts[0], 0.5) / rest) + (len(counts) - 1) * math.log(BACKOFF)
    for n in range(1, len(counts)):
        seen = np.flatnonzero(counts[n])
        score[seen] = np.log(counts[n][seen] / counts[n - 1][seen - 1]) + (len(counts) - 1 - n) * math.log(BACKOFF)
    return np.add.reduceat(score, np.cumsum(lengths) - lengths) / lengths


def score_documents(docs: DataFrame, tokenizer: str, end_id: int, order: int = 2) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``score``, the mean log score per token, for every document.

    ``order`` is the longest n-gram, 3 at most. A null or empty text is the end token alone. A
    repeated row is another document, which makes both likelier.
    """
    if not 1 <= order <= 3:
        raise ValueError("order must be 1, 2 or 3")
    blocks = saved(token_blocks(docs, tokenizer, end_id))
    tokens = blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    buckets = parts_for(tokens * order, GRAMS_PER_BUCKET)

    def list_grams(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, inside = unpacked(row["ids"]), places_in_documents(row["lengths"])
                for n in range(1, order + 1):
                    grams, times = np.unique(hashed_grams(ids, inside, n), return_counts=True)
                    bounds = bucket_bounds(grams, n, buckets)
                    held = np.flatnonzero(np.diff(bounds))
                    parts = [slice(bounds[bucket], bounds[bucket + 1]) for bucket in held]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(held, pa.int64()), pa.array([n] * len(held), pa.int32()), pa.array([row["block"]] * len(held), pa.int64()),
                         pa.array([packed(np.diff(grams[part], prepend=np.uint64(0))) for part in parts], pa.binary()),
                         pa.array([packed(times[part]) for part in parts], pa.binary())],
                        names=["bucket", "n", "block", "grams", "times"])

    def count(listed: pa.Table) -> pa.Table:
        columns = listed.select(["bucket", "n", "block"])
        grams = [np.cumsum(unpacked(part.as_py()), dtype=np.uint64) for part in listed.column("grams")]
        times = [unpacked(part.as_py()) for part in listed.column("times")]
        lengths, answers = np.array(columns.column("n")), [b""] * len(grams)
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            own = np.concatenate([times[row] for row in rows])
            _, place = np.unique(np.concatenate([grams[row] for row in rows]), return_inverse=True)
            # Sums of whole numbers stay exact below 2 ** 53.
            others = np.bincount(place, own)[place].astype(np.uint64) - own
            for row, part in zip(rows, np.split(others, np.cumsum([len(grams[row]) for row in rows])[:-1])):
                answers[row] = packed(part)
        return columns.append_column("elsewhere", pa.array(answers, pa.binary()))

    def score(held: pa.Table, counted: pa.Table) -> pa.Table:
        answers = sorted(counted.select(["n", "bucket", "elsewhere"]).to_pylist(), key=lambda row: (row["n"], row["bucket"]))
        elsewhere = [np.concatenate([np.zeros(0, np.uint64), *(unpacked(row["elsewhere"]) for row in answers if row["n"] == n)]) for n in range(1, order + 1)]
        row = held.to_pylist()[0]
        scores = block_scores(block_counts(unpacked(row["ids"]), row["lengths"], elsewhere), row["lengths"], tokens)
        return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array(scores)], names=["doc_id", "n_tokens", "score"])

    listed = blocks.select("block", "lengths", "ids").mapInArrow(list_grams, "bucket bigint, n int, block bigint, grams binary, times binary")
    counted = listed.groupBy("bucket").applyInArrow(count, "bucket bigint, n int, block bigint, elsewhere binary")
    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(score, "doc_id bigint, n_tokens bigint, score double")
