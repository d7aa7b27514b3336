"""Approximate counts and quantiles within their stated error, and the sample's guarantees.

Each is compared with an exact computation over the same lines.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from furrow.functions.dates import calendar_week, calendar_year
from furrow.plans import cycles, harvest


def within(approx, exact):
    if exact < 50:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= 0.05 * exact


def check_counts(pairs):
    assert pairs
    good = sum(1 for a, e in pairs if within(a, e))
    assert good >= 0.98 * len(pairs)
    assert all(abs(a - e) <= 0.15 * e + (1 if e < 50 else 0) for a, e in pairs)


@pytest.mark.parametrize("fixture", ["tables_mid", "tables_odd"])
def test_distinct_cycles_per_week(request, fixture):
    t = request.getfixturevalue(fixture)
    approx = {(r["year"], r["week"]): r["cycles"] for r in cycles.approx_distinct_cycles_per_week(t).collect()}
    live = t.event_lines.where((F.col("is_active") == 1) & F.col("event_id").isNotNull() & F.col("start_date").isNotNull())
    exact = live.groupBy(calendar_year("start_date").alias("y"), calendar_week("start_date").alias("w")).agg(F.countDistinct("event_id").alias("n"))
    exact = {(r["y"], r["w"]): r["n"] for r in exact.collect()}
    assert set(approx) == set(exact)
    check_counts([(approx[k], exact[k]) for k in exact])


def test_active_partitions_per_month(tables_mid):
    t = tables_mid
    approx = {r["month_start"]: r["partitions"] for r in cycles.approx_active_partitions_per_month(t).collect()}
    live = t.event_lines.where((F.col("is_active") == 1) & F.col("start_date").isNotNull())
    joined = live.join(t.farm_events.where(F.col("partition_id").isNotNull()), "event_id")
    exact = joined.groupBy(F.trunc("start_date", "month").alias("m")).agg(F.countDistinct("partition_id").alias("n"))
    exact = {r["m"]: r["n"] for r in exact.collect()}
    assert set(approx) == set(exact)
    check_counts([(approx[k], exact[k]) for k in exact])


def test_yield_quantiles_rank_error(tables_mid):
    t = tables_mid
    got = {r["crop"]: r for r in harvest.approx_yield_quantiles_by_crop(t).collect()}
    values = {}
    for r in harvest.crop_harvest_lines(t).where(F.col("total_yield").isNotNull()).select("crop", "total_yield").collect():
        values.setdefault(r["crop"], []).append(r["total_yield"])
    assert set(got) == set(values)
    for crop, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[crop]
        assert row["harvest_lines"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = max(1, math.ceil(q * n))
            positions = [i + 1 for i, v in enumerate(vs) if v == row[name]]
            assert positions, (crop, name)
            slack = 0 if n <= 100 else 0.01 * n
            assert min(abs(p - target) for p in positions) <= slack, (crop, name, n)


def test_stratified_sample(tables_mid):
    t = tables_mid
    lines = harvest.crop_harvest_lines(t)
    per_crop = {r["crop"]: r["n"] for r in lines.groupBy("crop").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = harvest.stratified_line_sample(t, 0.01, seed=17)
    rows = sample.collect()
    ids = [r["line_id"] for r in rows]
    assert len(ids) == len(set(ids))
    kept = {}
    for r in rows:
        kept[r["crop"]] = kept.get(r["crop"], 0) + 1
    assert set(kept) == set(per_crop)
    for crop, n in per_crop.items():
        expected = 0.01 * n
        assert abs(kept[crop] - expected) <= 4 * math.sqrt(expected) + 1 or kept[crop] == 1, (crop, n, kept[crop])
    stored = {r["line_id"]: (r["crop"], r["start_date"], r["total_yield"]) for r in lines.collect()}
    assert all(stored[r["line_id"]] == (r["crop"], r["start_date"], r["total_yield"]) for r in rows)
    again = sorted(r["line_id"] for r in harvest.stratified_line_sample(t, 0.01, seed=17).collect())
    assert again == sorted(ids)
    assert sorted(r["line_id"] for r in harvest.stratified_line_sample(t.replace(event_lines=t.event_lines.repartition(7)), 0.01, seed=17).collect()) == sorted(ids)
