"""Newest-row and nearest-text joins against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from furrow.operators.matching import nearest_text, newest_before

D = dt.date


def test_newest_row_by_hand(spark):
    asked = spark.createDataFrame([
        (1, 7, D(2025, 3, 10)), (2, 7, D(2025, 3, 9)), (3, 7, D(2025, 3, 1)), (4, 7, None), (5, None, D(2025, 3, 10)), (6, 8, D(2025, 3, 10)), (1, 7, D(2025, 3, 10)),
    ], "id int, key int, day date")
    known = spark.createDataFrame([
        (7, D(2025, 3, 5), 1, 0.5), (7, D(2025, 3, 10), 3, None), (7, D(2025, 3, 10), 2, 0.7), (7, D(2025, 3, 11), 4, 0.9), (7, None, 9, 0.1), (None, D(2025, 3, 1), 5, 0.2),
    ], "key int, seen date, survey int, value double")
    got = sorted((row.id, row.newest and (row.newest.survey, row.newest.value)) for row in newest_before(asked, known, "key", "day", "seen", "survey").collect())
    # Survey 3 is the last of its day, and its missing value is not filled from survey 2.
    assert got == [(1, (3, None)), (1, (3, None)), (2, (1, 0.5)), (3, None), (4, None), (5, None), (6, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_text_equals_comparing_all(spark):
    chance = random.Random(3)
    names = ["PLANTING", "HARVESTING", "UPROOTING", "NURSERY", "AB", "A", "ABCD"]
    texts = {"", "A", "B", "BA", "ÄB", "HARVEST", "SCOUTING"}
    for name in names:
        for _ in range(60):
            letters = list(name)
            for _ in range(chance.randrange(5)):
                at = chance.randrange(len(letters) + 1)
                letters[at : at + chance.randrange(2)] = chance.choice(["", "A", "G", "x"])
            texts.add("".join(letters))
    want = {}
    for text in texts:
        fitting = [(edits(text, name), name) for name in names if edits(text, name) * 10 <= len(name) * 3]
        want[text] = min(fitting, default=(None, None))
    found = nearest_text(spark.createDataFrame([(t,) for t in texts], "text string"), "text", spark.createDataFrame([(n,) for n in names], "name string"), "name")
    assert {row.text: (row.edits, row["name"]) for row in found.collect()} == want
