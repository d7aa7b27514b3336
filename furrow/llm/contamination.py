"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search over words.

Patterns are runs of consecutive words of benchmark items. A table of word pairs says how far the
search may jump when a pair ends no pattern; where a pattern may end, a hash of its last words selects
the few patterns to compare word for word. Patterns are kept as places in one list of the items' words.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
SUFFIX_WORDS = 4
# A search takes about 40 bytes per character, in each Python worker.
CHARS_PER_PASS = 8_000_000

# A-Z to a-z; digits, letters and the bytes of all characters beyond ASCII stay; the rest is space.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLDED).split()


class PassageSearch:
    """Searches word lists for all runs of ``size`` consecutive words of many items at once.

    ``items`` are pairs of an id and at least ``size`` words. Hashes that collide cost a comparison or a
    shorter jump, never a passage.
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]], size: int):
        self.size = size
        self.suffix = min(size, SUFFIX_WORDS)
        # Each distinct word once; the items' words in a row refer to these.
        self.known: dict[bytes, bytes] = {}
        self.words: list[bytes] = []
        self.starts, self.ids = array("q"), []
        self.jump: dict[int, int] = {}
        # By the hash of its last words: where a passage ends, and from there the next such passage.
        self.ending: dict[int, int] = {}
        self.next_ending: dict[int, int] = {}
        # Further items of the passages that several items hold.
        self.shared: dict[int, set[int]] = defaultdict(set)
        for item_id, words in items:
            self._add(item_id, [self.known.setdefault(word, word) for word in words])

    def _add(self, item_id: int | None, words: list[bytes]) -> None:
        size, first = self.size, len(self.words)
        self.starts.append(first)
        self.ids.append(item_id)
        self.words += words
        for last in range(min(1, size - 1), len(words)):
            pair = hash(tuple(words[max(0, last - 1) : last + 1])) if size > 1 else hash((words[last],))
            self.jump[pair] = min(self.jump.get(pair, size), max(0, size - 1 - last))
            if last < size - 1:
                continue
            passage = words[last - size + 1 : last + 1]
            key = hash(tuple(passage[-self.suffix :]))
            same = self._stored(key, passage)
            if same is None:
                if key in self.ending:
                    self.next_ending[first + last] = self.ending[key]
                self.ending[key] = first + last
            elif item_id is not None:
                self.shared[same].add(item_id)

    def _stored(self, key: int, passage: list[bytes]) -> int | None:
        """Where the equal passage ends in the items' words, or None."""
        end = self.ending.get(key)
        while end is not None and self.words[end - self.size + 1 : end + 1] != passage:
            end = self.next_ending.get(end)
        return end

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield (start, passage) for every place where a passage stands; ``owners`` takes the passage."""
        size, known, jump = self.size, self.known, self.jump
        last, count, far = size - 1, len(words), max(1, size - 1)
        while last < count:
            if words[last] not in known:
                last += size
                continue
            step = jump.get(hash(tuple(words[last - 1 : last + 1])) if size > 1 else hash((words[last],)), far)
            if step:
                last += step
                continue
            passage = self._stored(hash(tuple(words[last - self.suffix + 1 : last + 1])), words[last - size + 1 : last + 1])
            if passage is not None:
                yield last - size + 1, passage
            last += 1

    def owners(self, passage: int) -> set[int]:
        """Ids of the items that hold the passage."""
        first = self.ids[bisect_right(self.starts, passage) - 1]
        return self.shared.get(passage, set()) | ({first} if first is not None else set())


def passage_searches(items: Iterable[tuple[int | None, str]], window: int) -> list[PassageSearch]:
    """One search for the items of ``window`` or more words, and one per length of the shorter ones.

    A shorter item is one passage; an item without words is none.
    """
    by_size = defaultdict(list)
    for item_id, text in items:
        words = folded_words(text)
        if words:
            by_size[min(window, len(words))].append((item_id, words))
    return [PassageSearch(same_size, size) for size, same_size in by_size.items()]


@lru_cache(maxsize=1)
def _worker_searches(sent: Broadcast, window: int) -> list[PassageSearch]:
    """The searches over a block of the benchmark, kept for the worker's further tasks."""
    return passage_searches(sent.value, window)


def _passes(benchmark: DataFrame, chars_per_pass: int) -> Iterator[Broadcast]:
    """The benchmark's texts in blocks of about ``chars_per_pass`` characters, sent to all tasks."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, math.ceil(chars / chars_per_pass))
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).collect()
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(row) for row in block])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, chars_per_pass: int = CHARS_PER_PASS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    ``spans`` lists the stretches of words that benchmark windows cover, as a flat array of starts
    and ends (exclusive), in order and apart. ``items`` lists the ids of the items found. A null or
    empty text has no words; null or empty items are found nowhere; an item without an id still
    covers words. Repeated rows give repeated rows.

    The benchmark is searched block by block, so memory does not grow with it. Documents are never
    shuffled.
    """
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<int>").alias("spans"), F.array().cast("array<bigint>").alias("items"))
    schema = found.schema
    for sent in _passes(benchmark, chars_per_pass):
        def search(batches, sent=sent):
            searches = _worker_searches(sent, window)
            for batch in batches:
                counts, spans, items = [], [], []
                for text, before, known in zip(*(batch.column(name).to_pylist() for name in ("text", "spans", "items"))):
                    words = folded_words(text)
                    hits = [(start, start + search.size, (search, passage)) for search in searches for start, passage in search.find(words)]
                    merged: list[int] = []
                    for start, end in sorted([*((a, b) for a, b, _ in hits), *zip(before[::2], before[1::2])]):
                        if merged and start <= merged[-1]:
                            merged[-1] = max(merged[-1], end)
                        else:
                            merged += [start, end]
                    counts.append(len(words))
                    spans.append(merged)
                    items.append(sorted(set(known).union(*(search.owners(passage) for search, passage in {p for *_, p in hits}))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text"), pa.array(counts, pa.int64()),
                     pa.array(spans, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.int64()))],
                    names=["doc_id", "text", "n_words", "spans", "items"],
                )

        found = found.mapInArrow(search, schema)
    return found.drop("text")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, chars_per_pass: int = CHARS_PER_PASS) -> DataFrame:
    """The rows of ``docs`` without any benchmark window in their text, chosen where they lie."""
    for sent in _passes(benchmark, chars_per_pass):
        def keep(batches, sent=sent):
            searches = _worker_searches(sent, window)
            for batch in batches:
                texts = map(folded_words, batch.column("text").to_pylist())
                yield batch.filter(pa.array([not any(any(True for _ in search.find(words)) for search in searches) for words in texts], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
