"""The prefix trie of conversations: which openings they share, and how much text sharing them saves.

A node is a distinct sequence of first turns. It is named by a 128-bit hash that is built up turn by
turn, so equal openings meet in one group without their texts. Sums over subtrees come from a rollup in
bands of fixed height: every node is sent to its ancestors in its own band only, the nodes on top of the
bands form a trie of their own that is summed the same way, and their completed sums go to the ancestors in
the band above. A node is thus copied at most once per level of its band, and the number of rounds grows
with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import saved
from furrow.operators.joins import salted_join

BAND_HEIGHT = 8


class Trie(NamedTuple):
    #: One row per node: ``node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens``.
    nodes: DataFrame
    #: ``conv_id`` and the ``node`` at which the conversation ends.
    ends: DataFrame


def _node(first: str, second: str) -> Column:
    return F.struct(F.col(first).alias("a"), F.col(second).alias("b"))


def _root() -> Column:
    return F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Add ``place``, a turn's place in its conversation from 1, by ``turn`` (null first).

    Turns with the same number are ordered by a hash of role and text. The rows are sorted in ranges and
    numbered within each, so a conversation with very many turns is not one task's work. Adds ``range`` too.
    """
    tie = F.xxhash64("role", "text")
    ranges = saved(turns.withColumn("_tie", tie).repartitionByRange("conv_id", "turn", "_tie").withColumn("range", F.spark_partition_id()))
    runs = ranges.groupBy("conv_id", "range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select("conv_id", "range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("conv_id", "range").orderBy("turn", "_tie")
    numbered = ranges.withColumn("place", F.row_number().over(inside)).join(offsets, ["conv_id", "range"])
    return numbered.withColumn("place", F.col("place") + F.col("_before")).drop("_tie", "_before")


def openings(turns: DataFrame) -> DataFrame:
    """The opening that ends with each turn: ``conv_id, depth, a, b, parent_a, parent_b, chars``.

    ``a`` and ``b`` are the exclusive or of hashes of all turns so far with their places, so they can be
    built from both ends and taking off the last turn gives the parent.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    short = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("role"), F.xxhash64(text, F.lit(1), role).alias("text"), F.length(text).alias("chars"))
    placed = saved(numbered_turns(short).select(
        "conv_id", "range", F.col("place").cast("int").alias("depth"), "chars",
        F.xxhash64("place", "role", "text").alias("x"), F.xxhash64("text", "place", "role").alias("y"),
    ))
    runs = placed.groupBy("conv_id", "range").agg(F.bit_xor("x").alias("_x"), F.bit_xor("y").alias("_y"))
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = runs.select("conv_id", "range", *(F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("_x", "_y")))
    inside = Window.partitionBy("conv_id", "range").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.select("*", F.bit_xor("x").over(inside).alias("a"), F.bit_xor("y").over(inside).alias("b")).join(earlier, ["conv_id", "range"])
    a, b = F.col("a").bitwiseXOR(F.col("_x")), F.col("b").bitwiseXOR(F.col("_y"))
    return local.select("conv_id", "depth", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("x")).alias("parent_a"), b.bitwiseXOR(F.col("y")).alias("parent_b"), "chars")


def subtree_sums(nodes: DataFrame, steps: DataFrame, values: list[str], height: int = BAND_HEIGHT, unit: int = 1) -> DataFrame:
    """Sums of ``values`` over each node and everything below it, as ``node`` and ``values``.

    ``nodes`` has ``node``, ``depth`` and ``conv_id``, a conversation that passes through it; ``steps`` has the
    node of every conversation at every depth. Only depths that ``unit`` divides are looked at.
    """
    band = F.floor(F.col("depth") / (unit * height))
    paths = steps.where(F.col("depth") % unit == 0).groupBy("conv_id", band.alias("band")).agg(F.collect_list(F.struct("depth", "node")).alias("path"))
    add = [F.sum(value).alias(value) for value in values]

    def sent(rows: DataFrame, own_band: Column) -> DataFrame:
        """Each row's values at its ancestors in a band, itself included."""
        above = rows.withColumn("band", own_band).join(paths, ["conv_id", "band"])
        return above.select(F.explode(F.filter("path", lambda step: step["depth"] <= F.col("depth"))).alias("step"), *values).select("step.node", *values)

    inside = saved(sent(nodes, band).groupBy("node").agg(*add))
    tops = nodes.where(F.col("depth") % (unit * height) == 0)
    if tops.where("depth > 0").isEmpty():
        return inside
    tops = saved(tops.select("node", "depth", "conv_id").join(inside, "node"))
    complete = subtree_sums(tops, steps, values, height, unit * height)
    below = tops.where("depth > 0").select("node", "depth", "conv_id").join(complete, "node")
    return saved(inside.unionByName(sent(below, band - 1)).groupBy("node").agg(*add))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT) -> Trie:
    """Build the prefix trie of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further ``conv_id`` values that have no turns; these end at the root. A
    node's ``conv_id`` is the smallest one that passes through it, which with ``depth`` names it too. ``n_convs``
    counts the conversations that do, ``n_children`` the longer nodes right below, ``n_leaves`` the childless
    nodes in its subtree. ``saved_tokens`` adds up over the subtree what storing each node's last text once instead
    of once per conversation saves, in characters. A null role or text counts as empty. Repeated rows are turns of
    their own. Without any conversation there is no node; other columns are ignored.
    """
    opened = saved(openings(turns))
    ids = opened.select("conv_id")
    everyone = saved((ids if conversations is None else ids.unionByName(conversations.select("conv_id"))).distinct())
    grouped = opened.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
    ).select(_node("a", "b").alias("node"), _node("parent_a", "parent_b").alias("parent"), "depth", "conv_id", "n_convs", "chars")
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        _root().alias("node"), F.lit(None).cast(grouped.schema["parent"].dataType).alias("parent"), F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).alias("chars"))
    nodes = saved(grouped.unionByName(root))

    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.join(children, "node", "left").fillna(0, ["n_children"]).select(
        "*", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")))
    steps = opened.select("conv_id", "depth", _node("a", "b").alias("node")).unionByName(everyone.select("conv_id", F.lit(0).alias("depth"), _root().alias("node")))
    sums = subtree_sums(nodes.select("node", "depth", "conv_id", "n_leaves", "saved_tokens"), steps, ["n_leaves", "saved_tokens"], height)

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Half of all nodes can be children of the root or of one common opening.
    linked = salted_join(nodes.drop("n_leaves", "saved_tokens"), parents, "parent", "node").join(sums, "node")
    last = opened.groupBy("conv_id").agg(F.max("depth").alias("depth")).join(opened, ["conv_id", "depth"]).select("conv_id", _node("a", "b").alias("node"))
    ends = everyone.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", _root()).alias("node"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return Trie(linked.select(*columns), ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the SHA-256 of the ids that end there, ascending and joined by commas.

    The digest is defined over one text per node, so a node's ids are read in order by one task; they stream
    through it and are never held together.
    """
    def run(batches):
        current, digest = None, None
        for batch in batches:
            found = []
            for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if (a, b) == current:
                    digest.update(b",%d" % conv_id)
                    continue
                if digest:
                    found.append((*current, digest.hexdigest()))
                current, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
            yield rows(found)
        yield rows([(*current, digest.hexdigest())] if digest else [])

    def rows(found):
        columns = list(zip(*found)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "ends_sha256"])

    ordered = ends.select("node.a", "node.b", F.col("conv_id").cast("bigint")).repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ordered.mapInArrow(run, "a bigint, b bigint, ends_sha256 string").select(_node("a", "b").alias("node"), "ends_sha256")
