"""Properties that must hold whatever the input's layout or repetitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from farm_data import AS_OF
from fixture_tables import fixture_tables
from furrow.plans import calendar, harvest, land_prep, legend, quality
from furrow.sources.schemas import SCHEMAS


def same(a, b):
    return Counter(spark_rows(a)) == Counter(spark_rows(b))


@pytest.mark.parametrize("build", [
    lambda t: calendar.activity_calendar(t, AS_OF),
    lambda t: calendar.weekly_activity(t, AS_OF),
    lambda t: land_prep.land_prep_report(t, AS_OF),
    lambda t: legend.crop_legend(t),
    lambda t: harvest.harvest_by_crop_week(t),
])
def test_repartitioning_changes_nothing(tables_small, build):
    shuffled = tables_small.replace(
        event_lines=tables_small.event_lines.repartition(13),
        farm_events=tables_small.farm_events.repartition(3),
    )
    assert same(build(tables_small), build(shuffled))


def test_copies_change_nothing(tables_small):
    """Re-delivered lines, repeated projections and repeated batch flags leave results alone."""
    t = tables_small
    doubled = t.replace(
        event_lines=t.event_lines.unionByName(t.event_lines.sample(0.3, seed=2)),
        crops_yield_project=t.crops_yield_project.unionByName(t.crops_yield_project),
    )
    for build in [lambda x: calendar.weekly_activity(x, AS_OF), lambda x: land_prep.land_prep_report(x, AS_OF),
                  lambda x: harvest.monthly_harvest(x), lambda x: calendar.activity_calendar(x, AS_OF)]:
        assert same(build(t), build(doubled))


def test_grid_is_labels_times_weeks(tables_mid):
    t = tables_mid
    grid = calendar.activity_calendar(t, AS_OF)
    labels = calendar.block_area(t, AS_OF).count()
    weeks = calendar.calendar_week_columns(t, AS_OF).count()
    assert grid.count() == labels * weeks
    assert grid.select("block_label", "year", "week").distinct().count() == grid.count()


def test_harvest_adds_up(tables_mid):
    t = tables_mid
    weekly = calendar.weekly_activity(t, AS_OF).where(F.col("action_type") == "HARVESTING")
    total = weekly.agg(F.sum("total_yield")).first()[0]
    rec = calendar.calendar_reconciliation(t, AS_OF).agg(*[F.sum(c).alias(c) for c in ["harvested", "displayed", "off_grid", "overwritten"]]).first()
    assert rec["harvested"] == total
    assert rec["harvested"] == rec["displayed"] + rec["off_grid"] + rec["overwritten"]
    shown = calendar.weekly_totals(t, AS_OF).agg(F.sum("total_yield")).first()[0]
    assert shown == rec["displayed"]
    all_harvest = harvest.harvest_lines(t).agg(F.sum("total_yield")).first()[0]
    assert harvest.harvest_by_crop_week(t).agg(F.sum("total_yield")).first()[0] == all_harvest


def test_dedupe_round_trip(tables_odd):
    t = tables_odd
    once = quality.dedupe_event_lines(t)
    assert once.count() == t.event_lines.select("line_id").distinct().count()
    assert same(once, t.event_lines.distinct())


@pytest.mark.parametrize("build", [
    lambda t: calendar.activity_calendar(t, AS_OF),
    lambda t: calendar.weekly_totals(t, AS_OF),
    lambda t: land_prep.land_prep_report(t, AS_OF),
    lambda t: legend.crop_legend(t),
    lambda t: calendar.calendar_wide_map(t, AS_OF),
])
def test_empty_lines_give_empty_reports(spark, build):
    t = fixture_tables(spark, lines=[])
    full = build(fixture_tables(spark))
    empty = build(t)
    assert [(f.name, f.dataType.simpleString()) for f in empty.schema] == [(f.name, f.dataType.simpleString()) for f in full.schema]
    rows = empty.collect()
    assert all(r["block_label"] == "Total" for r in rows) if "cells" in empty.columns else rows == []


def test_wide_map_matches_long_calendar(tables_mid):
    t = tables_mid
    wide = {(r["is_total"], r["block_label"]): (r["area"], r["cells"]) for r in calendar.calendar_wide_map(t, AS_OF).collect()}
    long_rows = calendar.calendar_with_totals(t, AS_OF).collect()
    want = {}
    for r in long_rows:
        key = (r["is_total"], r["block_label"])
        area, cells = want.setdefault(key, (r["area"], {}))
        shown = r["cell_text"] if r["cell_text"] is not None else (None if r["cell_yield"] is None else f"{r['cell_yield']:.2f}")
        if shown is not None:
            cells[f"{r['year']}-{r['week']:02d}"] = shown
    assert wide == want
    sheet = calendar.calendar_sheet_wide(t, AS_OF)
    assert sheet.count() == len(want)
    assert len(sheet.columns) == 3 + calendar.calendar_week_columns(t, AS_OF).count()
