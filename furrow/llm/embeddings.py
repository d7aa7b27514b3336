"""Near-duplicate embeddings through spherical caps.

Directions are products of two random codes: any codeword for a vector's first half with any for its
second. A vector belongs to every direction it is close enough to. Because a direction's score is the
sum of two codeword scores, these are listed without looking at all directions. Vectors that share a
direction are compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import connected_components, group_tiles, map_groups, saved

CAPS_PER_VECTOR = 12
VECTORS_PER_CAP = 8
ROWS_PER_TILE = 1000


class ProductCode:
    """Directions for vectors of one length, as many as ``vectors`` need for small caps."""

    def __init__(self, length: int, vectors: int):
        self.codewords = max(16, math.ceil(math.sqrt(vectors * CAPS_PER_VECTOR / VECTORS_PER_CAP)))
        share = min(0.5, CAPS_PER_VECTOR / self.codewords**2)
        self.least = NormalDist().inv_cdf(1 - share) * math.sqrt(2 / length)
        rng = np.random.default_rng(length)
        self.halves = []
        for size in (length - length // 2, length // 2):
            words = rng.standard_normal((size, self.codewords))
            self.halves.append(words / np.maximum(np.linalg.norm(words, axis=0), 1e-12))

    def caps(self, unit: np.ndarray) -> list[np.ndarray]:
        """Numbers of all directions whose caps hold each unit vector, in ascending order."""
        split = len(self.halves[0])
        first, second = unit[:, :split] @ self.halves[0], unit[:, split:] @ self.halves[1]
        result = []
        for a, b in zip(first, second):
            # A vector far from all directions, as short ones can be, joins those near its best.
            least = min(self.least, 0.9 * (a.max() + b.max()))
            rows = np.flatnonzero(a >= least - b.max())
            columns = np.flatnonzero(b >= least - a.max())
            i, j = np.nonzero(a[rows, None] + b[columns] >= least)
            result.append(rows[i] * self.codewords + columns[j])
        return result


def _usable(vector) -> bytes | None:
    """The vector in double precision, or None if it is null, zero or not finite throughout."""
    if not vector or None in vector:
        return None
    values = np.array(vector, dtype=np.float64) + 0.0
    return values.tobytes() if np.isfinite(values).all() and values.any() else None


def unit_vectors(packed: list[bytes]) -> np.ndarray:
    values = np.frombuffer(b"".join(packed), dtype=np.float64).reshape(len(packed), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Takes ``vec_id`` and ``embedding`` and returns ``vec_id``, ``n_links`` (other vectors linked
    directly) and ``component_id`` (smallest ``vec_id`` reachable over links). Null and zero vectors,
    and those with null or non-finite values, link with nothing, nor do vectors of different lengths
    with each other. Equal vectors are compared once and counted in full.
    """
    def pack(batches):
        for batch in batches:
            packed = [_usable(vector) for vector in batch.column("embedding").to_pylist()]
            same = [hashlib.blake2b(own, digest_size=16).digest() if own else None for own in packed]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(packed, pa.binary()), pa.array(same, pa.binary())], names=["vec_id", "vector", "same"])

    rows = saved(vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(pack, "vec_id bigint, vector binary, same binary"))
    copies = saved(rows.where("same IS NOT NULL AND vec_id IS NOT NULL").groupBy("same").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    distinct = rows.join(copies.select("first_id", "copies"), rows.vec_id == copies.first_id).select("first_id", "copies", "vector")
    total = copies.count()

    def cover(batches):
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            packed = batch.column("vector").to_pylist()
            caps: list[list[int]] = [[] for _ in packed]
            for size in {len(own) for own in packed}:
                code = codes.setdefault(size, ProductCode(size // 8, total))
                own = [i for i, vector in enumerate(packed) if len(vector) == size]
                for i, found in zip(own, code.caps(unit_vectors([packed[i] for i in own]))):
                    # Vectors of another length get other caps.
                    caps[i] = (found + (size << 40)).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(caps, pa.list_(pa.int64()))], names=[*batch.schema.names, "caps"])

    covered = saved(distinct.mapInArrow(cover, "first_id bigint, copies bigint, vector binary, caps array<bigint>"))
    tiles = group_tiles(covered.select("first_id", F.explode("caps").alias("cap")), "cap", "first_id", ROWS_PER_TILE)

    def compare(group: pa.Table) -> pa.Table:
        ids, tile, home = (group.column(name).to_numpy() for name in ("first_id", "tile", "home"))
        unit = unit_vectors(group.column("vector").to_pylist())
        linked = unit @ unit.T >= cosine
        # A pair counts in the first cap that it shares, and once among that cap's tiles.
        cap = group.column("cap")[0].as_py()
        earlier = [[other for other in own if other < cap] for own in group.column("caps").to_pylist()]
        known = {other: i for i, other in enumerate({other for own in earlier for other in own})}
        held = np.zeros((len(ids), len(known) + 1), dtype=np.float32)
        for i, own in enumerate(earlier):
            held[i, [known[other] for other in own]] = 1
        counted = linked & (held @ held.T == 0) & ((tile[:, None] != tile) | home)
        np.fill_diagonal(counted, False)
        root = ids.copy()
        while True:
            least = np.where(linked, root, np.iinfo(np.int64).max).min(axis=1)
            if (least == root).all():
                break
            root = least
        return pa.table({"first_id": ids, "links": counted @ group.column("copies").to_numpy(), "root": root})

    groups = tiles.join(covered, "first_id").select("group", "cap", "tile", "home", "first_id", "copies", "vector", "caps")
    found = saved(map_groups(groups, "group", compare, "first_id bigint, links bigint, root bigint").where("links > 0 OR root <> first_id"))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first_id")
    return (
        rows.select("vec_id", "same").join(copies, "same", "left").join(links, "first_id", "left").join(components, "first_id", "left")
        .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                F.coalesce("component", "first_id", "vec_id").alias("component_id"))
    )
