"""Benchmark passages found by jumping equal those found by looking at every place."""

from __future__ import annotations

import random

import pytest

from furrow.llm.contamination import drop_contaminated, find_passages, folded_words, passage_searches


def plain_find(items, text, window):
    """Words hit and items found, by comparing every passage with every place."""
    words, hit, found = folded_words(text), set(), set()
    for item_id, item in items:
        own = folded_words(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for start in range(len(words) - size + 1):
                if words[start : start + size] == own[i : i + size]:
                    hit.update(range(start, start + size))
                    found.update([] if item_id is None else [item_id])
    return hit, found


def random_texts(rnd, count, longest):
    # Few different words, so passages overlap, repeat and share their ends.
    return [" ".join(rnd.choice("abc") for _ in range(rnd.randint(0, longest))) for _ in range(count)]


@pytest.mark.parametrize("window", [1, 2, 3, 5, 7])
def test_search_equals_every_place_compared(window):
    rnd = random.Random(window)
    for _ in range(40):
        items = [(rnd.choice([None, 1, 2, 3, 4]), text) for text in random_texts(rnd, 5, 12)]
        searches = passage_searches(items, window)
        for text in random_texts(rnd, 10, 40) + ["", "z", "a z b"]:
            hit, found = set(), set()
            for search in searches:
                for start, passage in search.find(folded_words(text)):
                    hit.update(range(start, start + search.size))
                    found |= search.owners(passage)
            assert (hit, found) == plain_find(items, text, window)


def test_blocks_of_the_benchmark_give_the_same_result(spark):
    rnd = random.Random(8)
    items = [(n, text) for n, text in enumerate(random_texts(rnd, 12, 15))] + [(None, "a b c a b"), (3, None), (3, "c c c c")]
    texts = random_texts(rnd, 30, 60) + [None, "", "b " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = {r["doc_id"]: r for r in find_passages(docs, benchmark, window=6).collect()}
    assert whole == {r["doc_id"]: r for r in find_passages(docs, benchmark, window=6, chars_per_pass=60).collect()}
    for n, text in list(enumerate(texts))[:-1]:
        hit, found = plain_find([(i, t or "") for i, t in items], text, 6)
        spans = whole[n]["spans"]
        assert {w for a, b in zip(spans[::2], spans[1::2]) for w in range(a, b)} == hit and set(whole[n]["items"]) == found
    clean = {r["doc_id"] for r in drop_contaminated(docs, benchmark, window=6, chars_per_pass=60).collect()}
    assert clean == {n for n, row in whole.items() if not row["spans"]}
