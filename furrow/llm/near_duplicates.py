"""Near-duplicate documents by the overlap of their word shingles.

An LSH forest proposes which documents may be alike: MinHash signatures are sorted in several orders,
and neighbours that share a long enough prefix are joined. How long depends on the region: where few
signatures lie together a short prefix is enough, in crowded regions it must be longer. Documents
joined that way form families. Within a family the full shingle sets are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import connected_components, group_tiles, map_groups, saved

ORDERS, DEPTH = 20, 6
SHORTEST, CROWD = 4, 32
SLICE_CHARS = 1 << 20
ROWS_PER_TILE = 1000

# A-Z to a-z and all white space to a space; every other byte stays.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93], dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * MIX[1]
    values = (values ^ (values >> np.uint64(27))) * MIX[2]
    return values ^ (values >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    base = int(MIX[3])
    powers = []
    for factor in (base, pow(base, -1, 2**64)):
        row = np.full(size + 1, factor, dtype=np.uint64)
        row[0] = 1
        powers.append(row.cumprod(dtype=np.uint64))
    return tuple(powers)


def text_slices(rows: pa.RecordBatch | pa.Table) -> Iterator[pa.RecordBatch | pa.Table]:
    """Consecutive rows with about ``SLICE_CHARS`` characters of text each."""
    sizes = np.cumsum([0, *(len(text) if text else 0 for text in rows.column("text").to_pylist())])
    first = 0
    while first < len(rows):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + SLICE_CHARS)))
        yield rows.slice(first, last - first)
        first = last


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the different runs of ``words`` words of each text.

    Fewer words are one run; no words, or a null text, give an empty set.
    """
    raw = [(text or "").encode("utf-8", "replace") for text in texts]
    joined = np.frombuffer(b" ".join([b"", *raw, b""]).translate(FOLDED), dtype=np.uint8)
    blank = joined == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    up, down = _powers(1 << (len(joined)).bit_length())
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum(joined * up[: len(joined)], out=sums[1:])
    hashes = _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        runs = runs * MIX[0] + hashes[i : i + len(runs)]
    runs = _mixed(runs)
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in raw)]))
    sets = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            sets.append(np.unique(runs[first : last - words + 1]))
        elif last > first:
            whole = int(last - first)
            for value in hashes[first:last].tolist():
                whole = (whole * int(MIX[0]) ^ value) % 2**64
            sets.append(np.array([whole], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """MinHash signatures of non-empty sets, one row each."""
    if not sets:
        return np.zeros((0, size), dtype=np.uint32)
    merged = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(own) for own in sets])[:-1]])
    factors = np.random.default_rng(7).integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    rows = np.empty((size, len(sets)), dtype=np.uint32)
    for i, factor in enumerate(factors):
        # High bits of a product depend on all bits of the hash.
        rows[i] = np.minimum.reduceat(((merged ^ (factor >> np.uint64(7))) * factor >> np.uint64(32)).astype(np.uint32), starts)
    return rows.T


def describe_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (a digest of the set) and ``prefixes`` per document.

    ``prefixes`` holds per order of the forest its number and the signature values it sorts by.
    """
    def describe(batches):
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text").to_pylist(), words)
                filled = [i for i, own in enumerate(sets) if len(own)]
                values = signatures([sets[i] for i in filled], ORDERS * DEPTH).reshape(-1, ORDERS, DEPTH)
                order = np.broadcast_to(np.arange(ORDERS, dtype=np.uint32)[:, None], (len(filled), ORDERS, 1))
                keys = np.concatenate([order, values], axis=2).astype(">u4")
                prefixes: list[list[bytes]] = [[] for _ in sets]
                for i, rows in zip(filled, keys):
                    prefixes[i] = [row.tobytes() for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(own) for own in sets], pa.int64()),
                     pa.array([hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None for own in sets], pa.binary()),
                     pa.array(prefixes, pa.list_(pa.binary()))],
                    names=["doc_id", "n_shingles", "same", "prefixes"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, same binary, prefixes array<binary>")


def forest_neighbours(described: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of neighbours with a long enough common prefix in one of the orders.

    A prefix of at least ``SHORTEST`` values joins two neighbours if at most ``CROWD`` rows share it,
    and a full one always does, so the length needed adapts to the region. Joining neighbours joins
    everything that shares the prefix; nothing is capped. Each task sorts a range of the orders, and
    the ends of neighbouring ranges are compared afterwards.
    """
    rows = described.select("doc_id", F.explode("prefixes").alias("prefix"))
    ordered = rows.repartitionByRange("prefix", "doc_id").sortWithinPartitions("prefix", "doc_id")

    def neighbours(batches):
        from pyspark import TaskContext

        first = last = None
        for batch in batches:
            if not len(batch):
                continue
            ids, prefixes = batch.column("doc_id").to_pylist(), batch.column("prefix").to_pylist()
            first = first or (ids[0], prefixes[0])
            if last:
                ids, prefixes = [last[0], *ids], [last[1], *prefixes]
            last = ids[-1], prefixes[-1]
            values = np.frombuffer(b"".join(prefixes), dtype=">u4").reshape(len(ids), -1)
            equal = np.logical_and.accumulate(values[1:] == values[:-1], axis=1)
            joined = equal[:, DEPTH].copy()
            for depth in range(SHORTEST, DEPTH):
                region = np.concatenate([[0], np.cumsum(~equal[:, depth])])
                joined |= equal[:, depth] & (np.bincount(region)[region[1:]] <= CROWD)
            ids = np.array(ids, dtype=np.int64)
            a, b = ids[:-1][joined], ids[1:][joined]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(b), *(pa.nulls(len(a), kind) for kind in (pa.int32(), pa.binary(), pa.binary()))],
                names=["a", "b", "part", "first", "last"])
        if last:
            yield pa.RecordBatch.from_arrays(
                [pa.array([first[0]]), pa.array([last[0]]), pa.array([TaskContext.get().partitionId()], pa.int32()),
                 pa.array([first[1]], pa.binary()), pa.array([last[1]], pa.binary())],
                names=["a", "b", "part", "first", "last"])

    found = saved(ordered.mapInArrow(neighbours, "a bigint, b bigint, part int, first binary, last binary"))
    # One row per task, so a single window over all of them stays small.
    tasks = Window.orderBy("part")
    size = 4 * (SHORTEST + 1)
    ends = found.where("part IS NOT NULL").select(
        F.lag("b").over(tasks).alias("a"), F.col("a").alias("b"), F.lag("last").over(tasks).alias("last"), "first")
    ends = ends.where(F.substring("last", 1, size) == F.substring("first", 1, size))
    return found.where("part IS NULL").select("a", "b").unionByName(ends.select("a", "b")).distinct()


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number of a component for every set; sets that overlap by at least ``percent`` are linked.

    A set's overlaps with all others are counted at once through the lists of who has each shingle.
    When everything is joined no further link can matter.
    """
    count = len(sets)
    sizes = np.array([len(own) for own in sets])
    component = np.arange(count)
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(count), sizes)[np.argsort(places, kind="stable")]
    ends = np.cumsum(np.bincount(places, minlength=len(values)))
    starts = np.concatenate([[0], ends[:-1]])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(count - 1):
        if (component == component[0]).all():
            break
        own = places[offsets[i] : offsets[i + 1]]
        lengths = ends[own] - starts[own]
        listed = np.repeat(starts[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[listed], minlength=count)
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        joined = np.unique(component[linked])
        if len(joined) > 1:
            component[np.isin(component, joined)] = joined[0]
    return component


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by at least ``percent``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable over
    links. Words are separated by white space and compare without the case of A-Z. A text with fewer
    words is one shingle; a null or empty text has none and stands alone. Rows without an id stand
    alone too. Copies with equal sets are grouped before anything is compared.
    """
    described = saved(describe_documents(docs, words))
    sets = saved(described.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("first_id")))
    distinct = described.join(sets, described.doc_id == sets.first_id, "left_semi")
    families = connected_components(forest_neighbours(distinct)).withColumnRenamed("node", "first_id")
    tiles = group_tiles(families, "component", "first_id", ROWS_PER_TILE).select("first_id", "group")
    # A sort-merge join at every size; a broadcast would only ever suit small inputs.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("first_id"), "text").join(tiles.hint("merge"), "first_id")

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows.column("first_id").to_numpy()
        overlapping = link_sets([own for part in text_slices(rows) for own in shingle_sets(part.column("text").to_pylist(), words)], percent)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, overlapping, ids)
        return pa.table({"a": ids, "b": smallest[overlapping]})

    linked = map_groups(texts, "group", compare, "a bigint, b bigint").where("a <> b")
    components = connected_components(linked).withColumnRenamed("node", "first_id")
    return (
        described.select("doc_id", "n_shingles", "same").join(sets, "same", "left").join(components, "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )
