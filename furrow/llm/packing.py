"""Pack tokenized documents into as few fixed-length sequences as possible.

The plan is made from the histogram of lengths alone. All patterns of up to three documents that
fill a sequence are enumerated, non-negative least squares finds how often to repeat each so that
the histogram is used up, and what rounding leaves over is packed best fit first.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import parts_for, saved
from furrow.llm.tokens import CACHED_WORDS, packer

Pattern = tuple[tuple[int, ...], int]
ROWS_PER_GROUP = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` per piece. All pieces of a cut document but
    the first are full. A null or empty text is the end id alone.
    """
    def cut(batches):
        tokens = packer(tokenizer, cached_words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokens.pack(text, end_id)
                count = len(ids) // 4
                ends = range(count % capacity or capacity, count + 1, capacity)
                for piece, end in enumerate(ends):
                    start = end - capacity if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def full_patterns(capacity: int) -> np.ndarray:
    """All ways to fill ``capacity`` with three lengths, of which one or two may be 0."""
    longest = np.arange(-(-capacity // 3), capacity + 1)
    rows = [np.stack([np.full(len(second), first), second, capacity - first - second], axis=1)
            for first in longest
            for second in [np.arange(-(-(capacity - first) // 2), min(first, capacity - first) + 1)]]
    return np.concatenate(rows)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeats whose pieces come closest to ``histogram``, by multiplicative updates."""
    size = len(histogram)
    wanted = histogram[patterns].sum(axis=1).astype(float)
    repeats = np.where((histogram[patterns] > 0)[:, 0], wanted / max(1, wanted.sum()) * histogram.sum() / 3, 0.0)
    for _ in range(steps):
        used = sum(np.bincount(column, repeats, size) for column in patterns.T)
        used[0] = 0
        repeats *= wanted / np.maximum(used[patterns].sum(axis=1), 1e-9)
    return repeats


def best_fit(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Best-fit-decreasing packing of a histogram, many equal pieces at a time."""
    open_by_room: dict[int, Counter] = defaultdict(Counter)
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            room = min((room for room, held in open_by_room.items() if room >= length and held), default=capacity)
            held = open_by_room[room]
            content, bins = next(iter(held.items())) if held else ((), count)
            each = min(room // length, count)
            filled = min(bins, count // each)
            if content:
                held[content] -= filled
                held += Counter()
            open_by_room[room - each * length][content + (length,) * each] += filled
            count -= filled * each
    return [(content, bins) for held in open_by_room.values() for content, bins in held.items() if bins]


def plan_packing(histogram: np.ndarray) -> list[Pattern]:
    """Patterns and repeats that hold every piece; ``histogram[n]`` counts the pieces of length n.

    With few documents rounding can cost more than fitting gains. Then best fit plans them all.
    """
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    patterns = full_patterns(capacity)
    # Rounding the running total keeps the number of sequences, however small the single repeats.
    repeats = np.diff(np.round(np.cumsum(fit_repeats(patterns, left))), prepend=0).astype(np.int64)
    plan: list[Pattern] = []
    for row in np.flatnonzero(repeats):
        lengths = tuple(int(n) for n in patterns[row] if n)
        times = min(int(repeats[row]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if times > 0:
            plan.append((lengths, times))
            for n in lengths:
                left[n] -= times
    plan += best_fit(left, capacity)
    return min(plan, best_fit(histogram, capacity), key=lambda own: sum(times for _, times in own))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Only the counts per length, ``capacity`` numbers, reach the driver, and the plan sent back is
    bounded by the number of patterns. Pieces of a length are numbered in groups of bounded size, so
    a length that a third of all pieces share is no single task's work.
    """
    spark = pieces.sparkSession
    groups = parts_for(pieces.count(), ROWS_PER_GROUP)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = saved(grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = count

    slots = defaultdict(list)
    taken, first = Counter(), 0
    for lengths, times in plan_packing(histogram):
        offset = 0
        for length in lengths:
            slots[length].append((taken[length], first, offset))
            taken[length] += times
            offset += length
        first += times
    sent = spark.sparkContext.broadcast({length: np.array(rows, dtype=np.int64).T for length, rows in slots.items()})

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("_rank", F.row_number().over(inside)).join(starts, ["length", "_group"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before") - 1).drop("_group", "_before")

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length, rank):
        import pandas as pd

        lengths, ranks = length.to_numpy(), rank.to_numpy()
        result = np.empty((2, len(ranks)), dtype=np.int64)
        for own in np.unique(lengths):
            rows = np.flatnonzero(lengths == own)
            taken_before, sequence, offset = sent.value[int(own)]
            at = np.searchsorted(taken_before, ranks[rows], side="right") - 1
            result[:, rows] = sequence[at] + ranks[rows] - taken_before[at], offset[at]
        return pd.DataFrame({"sequence_id": result[0], "offset": result[1]})

    return ranked.withColumn("_slot", place("length", "_rank")).select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Tokenize, cut and pack whole documents into sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` per piece. Every row of
    ``docs`` is a document of its own, repeated ones too; other columns are ignored. Each worker remembers
    the tokens of ``cached_words`` words; fewer take less memory and more time.
    """
    return pack_pieces(saved(token_pieces(docs, tokenizer, end_id, capacity, cached_words)), capacity)
