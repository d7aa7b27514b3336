"""Versioned outputs: commits are all-or-nothing, reruns supersede, backfills resume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from farm_data import AS_OF, scale_dir
from furrow import jobs
from furrow.sources.sinks import commit, latest, new_run_id, read_output, write_output
from furrow.plans import history


def scratch():
    return tempfile.mkdtemp(prefix="furrow-test-out-")


def test_uncommitted_run_stays_invisible(spark):
    root = scratch()
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    commit(spark, root, [write_output(first, root, "t", new_run_id())])
    # A second run writes but fails before its commit: readers still see the first version.
    write_output(spark.createDataFrame([(2, "b")], "k int, v string"), root, "t", new_run_id())
    assert [tuple(r) for r in read_output(spark, root, "t").collect()] == [(1, "a")]
    commit(spark, root, [write_output(spark.createDataFrame([(3, "c")], "k int, v string"), root, "t", new_run_id())])
    assert [tuple(r) for r in read_output(spark, root, "t").collect()] == [(3, "c")]


def test_csv_headers_and_order(spark):
    root = scratch()
    df = spark.range(50).selectExpr("CAST(id AS INT) AS a", "CAST(50 - id AS STRING) AS b").orderBy("a").repartition(1).orderBy("a")
    commit(spark, root, [write_output(df, root, "r", new_run_id(), "csv", headers=["First", "Second"])])
    back = read_output(spark, root, "r")
    assert back.columns == ["First", "Second"]
    assert [int(r["First"]) for r in back.collect()] == list(range(50))


def test_publish_reports_writes_all_four(spark):
    root = scratch()
    counts = {r["report"]: r["row_count"] for r in jobs.publish_reports(spark, scale_dir("sf0.001"), as_of=AS_OF, target=root).collect()}
    assert set(counts) == {"land_prep_report", "activity_calendar", "weekly_totals", "crop_legend"}
    lp = read_output(spark, root, "land_prep_report")
    assert lp.columns == ["Partition", "Crop", "Planting Date", "Planting Wk-Year", "Status"]
    assert lp.count() == counts["land_prep_report"]
    direct = jobs.land_prep_report(spark, scale_dir("sf0.001"), as_of=AS_OF).count()
    assert counts["land_prep_report"] == direct
    assert read_output(spark, root, "activity_calendar").count() == counts["activity_calendar"]


def test_publishing_a_farm_without_lines(spark, tables_small):
    root = scratch()
    empty = tables_small.replace(event_lines=tables_small.event_lines.where("line_id IS NULL"))
    assert {r["row_count"] for r in jobs.publish_reports(spark, empty, as_of=AS_OF, target=root).collect()} == {0}


def test_publishing_keeps_one_row_per_cycle_outside_the_reports(tables_small):
    """The cached lines are those of the report ranges, and one cycle id for all others."""
    from pyspark.sql import functions as F

    from furrow.plans.publish import shared_inputs

    lines, cycles = shared_inputs(tables_small, AS_OF)
    outside = lines.where("line_id IS NULL")
    assert outside.count() == outside.select("event_id").distinct().count()
    assert lines.where("line_id IS NOT NULL").agg(F.count("line_id") == F.countDistinct("line_id")).first()[0]
    for df in (lines, cycles):
        df.unpersist()


def test_backfill_resumes_and_reruns(spark, tables_small):
    root = scratch()
    mondays = [dt.date(2026, 1, 5) + dt.timedelta(days=7 * i) for i in range(8)]
    assert history.backfill_land_prep(tables_small, mondays[:3], root) == mondays[:3]
    assert history.backfill_land_prep(tables_small, mondays, root) == mondays[3:]
    assert history.backfill_land_prep(tables_small, mondays, root) == []
    assert history.backfill_land_prep(tables_small, mondays, root, rerun=[mondays[1]]) == [mondays[1]]
    got = Counter(tuple(r) for r in history.read_land_prep_history(spark, root).collect())
    want = Counter(tuple(r) for r in history.land_prep_history(tables_small, mondays).collect())
    assert got == want


def test_missing_output_is_reported(spark):
    with pytest.raises(FileNotFoundError):
        read_output(spark, scratch(), "nothing")


def test_csv_keeps_every_text_exactly(spark):
    root = scratch()
    # Names made up for the test.
    names = [" Okra ", "", None, 'say "hi"', "back\\slash", "two\nlines", "comma, name", "Okra", "\\N", "\\\\N", "N", "\\N\n", "\\n"]
    df = spark.createDataFrame(list(enumerate(names)), "k int, crop string")
    commit(spark, root, [write_output(df, root, "legend", new_run_id(), "csv")])
    assert {int(r["k"]): r["crop"] for r in read_output(spark, root, "legend").collect()} == dict(enumerate(names))


def test_batches_apply_in_any_order(spark, tables_small):
    from furrow.plans.incremental import WeeklyActivityStore

    lines = tables_small.event_lines
    halves = [lines.where(f"pmod(xxhash64(line_id), 2) = {i}") for i in range(2)]
    stores = [WeeklyActivityStore(spark, scratch()) for _ in range(2)]
    for store, order in zip(stores, ([0, 1], [1, 0])):
        assert [store.apply(tables_small, halves[i], i, AS_OF) for i in order] == [True, True]
        assert not store.apply(tables_small, halves[0], 0, AS_OF)
    assert Counter(map(tuple, stores[0].current().collect())) == Counter(map(tuple, stores[1].current().collect()))


def test_a_batch_writes_only_the_years_it_has_lines_of(spark, tables_small):
    from furrow.plans.calendar import weekly_activity
    from furrow.plans.incremental import WeeklyActivityStore

    root = scratch()
    store = WeeklyActivityStore(spark, root)
    lines = tables_small.event_lines
    last = lines.where("is_active = 1").selectExpr("max(year(start_date)) AS y").first()["y"]
    late = lines.where(f"year(start_date) = {last}")
    assert store.apply(tables_small, lines.where(f"year(start_date) < {last} OR start_date IS NULL"), 0, "2025-06-15")
    before = {v["part"]: v["path"] for v in latest(spark, root, "weekly_year")}
    assert store.apply(tables_small, late, 1, "2025-06-15")
    # The same lines again, and a batch without lines, change nothing.
    assert store.apply(tables_small, late, 2, "2025-06-15") and store.apply(tables_small, late.limit(0), 3, "2025-06-15")
    after = {v["part"]: v["path"] for v in latest(spark, root, "weekly_year")}
    assert before and {y for y in after if after[y] != before.get(y)} == {str(last)}
    assert store.applied_batches() == [0, 1, 2, 3]
    want = weekly_activity(tables_small, "2025-06-15")
    assert Counter(map(tuple, store.current().collect())) == Counter(map(tuple, want.collect()))


def test_a_batch_without_calendar_lines_stores_only_its_record(spark, tables_small):
    from furrow.plans.incremental import WeeklyActivityStore

    root = scratch()
    store = WeeklyActivityStore(spark, root)
    assert store.apply(tables_small, tables_small.event_lines.where("start_date < '2025-01-01'"), 0, "2025-06-15")
    assert os.listdir(root) == ["_manifest"]
    assert store.applied_batches() == [0] and store.current().count() == 0


def test_calendar_reads_few_change_sets(spark):
    from furrow.plans.incremental import CalendarSnapshot

    snapshot = CalendarSnapshot(spark, scratch(), changes_per_base=2)
    schema = "block_label string, area decimal(18,2), year int, week int, cell_text string, cell_yield decimal(28,2), fill_hex string, emphasis boolean"
    for day in range(6):
        # One cell stays, one changes its text, one goes and another comes, and one has no label.
        cells = [("A", 1, "same"), ("A", 2, f"day {day}"), (f"B{day}", 1, None), (None, 1, f"{day // 2}")]
        calendar = spark.createDataFrame([(b, None, 2026, w, text, None, None, text is not None) for b, w, text in cells], schema)
        assert snapshot.merge(calendar) > 0
        assert snapshot.merge(calendar) == 0
        assert Counter(map(tuple, snapshot.current().collect())) == Counter(map(tuple, calendar.collect()))
        assert len(snapshot._versions()) <= 2


def test_every_year_gets_its_columns(spark):
    from furrow.operators.calendar import year_list

    assert year_list(spark.range(1000, 2000).selectExpr("CAST(id AS INT) AS year")) == list(range(1000, 2000))
