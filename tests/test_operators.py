"""Operators without a reference statement, against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from furrow.operators.intervals import days_per_year, merge_spans, overlap_profile


def spans_rows(seed=5, keys=6):
    rnd = random.Random(seed)
    base = dt.date(2024, 12, 1)
    rows = []
    for k in range(keys):
        for i in range(rnd.randint(1, 9)):
            s = base + dt.timedelta(days=rnd.randint(0, 120))
            rows.append((k, i, s, s + dt.timedelta(days=rnd.randint(0, 60))))
    # One hot key with many spans on few days: shared starts, shared ends, one-day spans.
    for i in range(300):
        s = base + dt.timedelta(days=rnd.randint(0, 8))
        rows.append((keys, i, s, s + dt.timedelta(days=rnd.choice([0, 0, 1, 3, 40]))))
    return rows


def test_overlap_profile(spark):
    rows = spans_rows()
    df = spark.createDataFrame(rows, "k int, id int, span_start date, span_end date")
    got = {r["k"]: (r["spans"], r["overlap_pairs"], r["max_concurrent"]) for r in overlap_profile(df, "k").collect()}
    for k in {r[0] for r in rows}:
        spans = [(s, e) for kk, _, s, e in rows if kk == k]
        pairs = sum(1 for a, b in combinations(spans, 2) if a[0] <= b[1] and b[0] <= a[1])
        days = {}
        for s, e in spans:
            d = s
            while d <= e:
                days[d] = days.get(d, 0) + 1
                d += dt.timedelta(days=1)
        assert got[k] == (len(spans), pairs, max(days.values())), k


def test_merge_spans_and_days_per_year(spark):
    rows = spans_rows(seed=9)
    df = spark.createDataFrame(rows, "k int, id int, span_start date, span_end date")
    got = {(r["k"], r["year"]): r["days"] for r in days_per_year(merge_spans(df, "k"), "k").collect()}
    want = {}
    for k in {r[0] for r in rows}:
        covered = set()
        for kk, _, s, e in rows:
            if kk == k:
                covered |= {s + dt.timedelta(days=i) for i in range((e - s).days + 1)}
        for d in covered:
            want[(k, d.year)] = want.get((k, d.year), 0) + 1
    assert got == want


def test_salted_join_equals_plain_join(spark):
    from furrow.operators.joins import salted_join

    rnd = random.Random(4)
    # One key holds most rows; some keys are missing on the small side; some keys are NULL.
    large = [(i, 1 if i % 3 else rnd.choice([2, 3, 4, None, 99])) for i in range(600)]
    small = [(1, "one"), (2, "two"), (3, "three"), (4, None)]
    ldf = spark.createDataFrame(large, "i int, k int")
    sdf = spark.createDataFrame(small, "k int, v string")
    plain = Counter(tuple(r) for r in ldf.join(sdf, "k", "left").collect())
    for share in (0.001, 0.1, 1.0):
        salted = Counter(tuple(r) for r in salted_join(ldf, sdf, "k", "i", hot_share=share).collect())
        assert salted == plain, share
    # Hot keys picked from another frame (here with extra copies of key 2) give the same rows.
    probe = ldf.unionByName(ldf.where("k = 2")).unionByName(ldf.where("k = 2"))
    assert Counter(tuple(r) for r in salted_join(ldf, sdf, "k", "i", probe=probe).collect()) == plain


def test_rotation_order_with_a_hot_partition(spark):
    from furrow.plans.cycles import crop_rotation_history
    from furrow.sources.schemas import SCHEMAS
    from furrow.sources.tables import FarmTables

    rnd = random.Random(21)
    base = dt.date(2025, 1, 1)
    stamp = dt.datetime(2025, 1, 1)
    crops = [(1, "Beans", "#00AA00", 1), (2, "Maize", None, 1), (3, None, "#123456", 1)]
    # Partition 1 holds most cycles, many planted on the same few days; crop 9 is unknown.
    cycles = [(e, 1 if e % 4 else rnd.choice([2, 3, None]), rnd.choice([1, 2, 3, 9, None]), stamp) for e in range(1, 400)]
    lines, line_id = [], 0
    for e, _, _, _ in cycles:
        for _ in range(rnd.randint(0, 3)):
            line_id += 1
            day = base + dt.timedelta(days=rnd.choice([0, 0, 1, 2, 30, rnd.randint(0, 400)]))
            action = rnd.choice(["PLANTING", "PLANTING", "planting", "HARVESTING"])
            lines.append((line_id, e, day if rnd.random() > 0.05 else None, action, None, rnd.choice([1, 1, 1, 0]), stamp, None))
    data = {name: [] for name in SCHEMAS}
    data.update(event_lines=lines, farm_events=cycles, crops=crops)
    tables = FarmTables(**{name: spark.createDataFrame(data[name], SCHEMAS[name]) for name in SCHEMAS})

    crop_of = {c[0]: c[1] for c in crops}
    planted = {}
    for _, e, day, action, _, active, _, _ in lines:
        if active == 1 and action == "PLANTING" and day is not None:
            planted[e] = min(planted.get(e, day), day)
    want = {}
    by_partition = {}
    for e, p, crop_id, _ in cycles:
        if p is not None and e in planted:
            by_partition.setdefault(p, []).append((planted[e], e, crop_of.get(crop_id)))
    for p, rows in by_partition.items():
        rows.sort()
        for i, (day, e, crop) in enumerate(rows):
            prev = rows[i - 1] if i else None
            want[e] = (p, crop, day, i + 1, prev[2] if prev else None, (day - prev[0]).days if prev else None)
    got = {
        r["event_id"]: (r["partition_id"], r["crop"], r["planted_on"], r["seq"], r["previous_crop"], r["days_since_previous"])
        for r in crop_rotation_history(tables).collect()
    }
    assert got == want

