"""The conversation trie equals one built from full prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

import plain
from furrow.llm.conversation_trie import conversation_trie, end_digests


def turns_of(kind):
    chance = random.Random(5)
    if kind == "common opening":
        return [(c, t, "user", chance.choice("ab") * (t + 1) if t > 2 else "hello") for c in range(60) for t in range(chance.randrange(1, 12))]
    if kind == "long":
        return [(c, t, None, "x" if t < 90 + c else "y") for c in range(3) for t in range(100)]
    if kind == "odd":
        return [(1, None, None, None), (1, 1, "", ""), (2, 1, "user", None), (2, 1, "user", None), (3, 5, "", ""), (3, 9, None, None), (4, 0, "a", "bc"), (5, 0, "ab", "c")]
    return []


@pytest.mark.parametrize("kind", ["common opening", "long", "odd", "none"])
@pytest.mark.parametrize("height", [2, 8])
def test_nodes(spark, kind, height):
    turns = turns_of(kind)
    others = [70, 71] if kind == "common opening" else []
    rows = spark.createDataFrame([(*row, "x") for row in turns], "conv_id bigint, turn int, role string, text string, depth string")
    trie = conversation_trie(rows, spark.createDataFrame([(i,) for i in others], "conv_id bigint"), height)
    ended = {row.node: row.ends_sha256 for row in end_digests(trie.ends).collect()}
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    got = {(row.conv_id, row.depth): (*tuple(row)[3:], ended.get(row.node, digest([]))) for row in trie.nodes.collect()}
    want = plain.conversation_nodes(turns, others)
    assert got == {key: (*row[:5], digest(row[5])) for key, row in want.items()}
