"""Level shifts, crop sequences, span counts and the line store against brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from farm_data import scale_dir
from furrow import jobs
from furrow.plans.cycles import crop_rotation_history
from furrow.plans.line_store import find_lines, store_lines
from furrow.sources.tables import scan_tables


def every_cut(n, least):
    """All ways to cut ``n`` values into segments of ``least`` or more, fewest segments and earliest cuts first."""
    def ways(start):
        if start == n:
            yield []
        for end in range(start + least, n + 1):
            yield from ([(start, end), *rest] for rest in ways(end))

    return sorted(ways(0), key=lambda cuts: (len(cuts), [end for _, end in cuts]))


def test_level_shifts_cover_each_series(spark):
    folder = scale_dir("sf0.01")
    series = defaultdict(list)
    for row in jobs.smoothed_weekly_harvest(spark, folder).orderBy("week_start").collect():
        series[row.crop].append((row.week_start, math.log1p(max(0.0, float(row.total_yield)))))
    segments = defaultdict(list)
    for row in jobs.harvest_level_shifts(spark, folder).orderBy("segment_start").collect():
        segments[row.crop].append(row)
    assert segments.keys() == series.keys()
    for crop, rows in segments.items():
        place, before = 0, None
        for row in rows:
            part = series[crop][place : place + row.weeks]
            assert (row.segment_start, row.segment_end) == (part[0][0], part[-1][0])
            assert row.mean_level == pytest.approx(np.mean([level for _, level in part]))
            assert row["shift"] is None if before is None else row["shift"] == pytest.approx(row.mean_level - before)
            place, before = place + row.weeks, row.mean_level
        assert place == len(series[crop]) and (len(rows) == 1 or min(row.weeks for row in rows) >= 8)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crop_sequences_equal_brute_force(spark, folder):
    histories = defaultdict(list)
    for row in crop_rotation_history(scan_tables(spark, scale_dir(folder))).orderBy("partition_id", "seq").collect():
        if row.crop is not None:
            histories[row.partition_id].append(row.crop)
    needed = max(5, 0.1 * len(histories))

    def followers(crops):
        rests = [iter(history) for history in histories.values()]
        return sum(all(crop in rest for crop in crops) for rest in rests)

    # A frequent sequence without its last crop is frequent, so longer ones grow from shorter ones.
    names = sorted({crop for history in histories.values() for crop in history})
    frequent, longest = {}, [()]
    while longest:
        grown = {(*crops, name): followers((*crops, name)) for crops in longest for name in names}
        longest = [crops for crops, n in grown.items() if n >= needed]
        frequent.update((crops, grown[crops]) for crops in longest if len(crops) > 1)
    rows = jobs.frequent_crop_sequences(spark, scale_dir(folder)).collect()
    assert frequent and {tuple(row.crops): row.partitions for row in rows} == frequent
    assert all(row.share == pytest.approx(row.partitions / len(histories)) for row in rows)


def test_span_counts_are_close(spark, duck_mid):
    duck_mid.execute("""CREATE OR REPLACE TEMP TABLE active AS
        SELECT DISTINCT CAST(date_trunc('week', start_date) AS DATE) AS week, event_id FROM event_lines
        WHERE is_active = 1 AND event_id IS NOT NULL AND start_date IS NOT NULL""")
    weeks = defaultdict(set)
    for week, cycle in duck_mid.execute("SELECT week, event_id FROM active").fetchall():
        weeks[week].add(cycle)
    got = {(row.first_week, row.last_week): row.cycles for row in jobs.approx_cycles_per_week_span(spark, scale_dir("sf0.01")).collect()}
    ordered, errors = sorted(weeks), []
    assert len(got) == len(ordered) * (len(ordered) + 1) // 2
    for i, first in enumerate(ordered):
        seen = set()
        for last in ordered[i:]:
            seen |= weeks[last]
            error = abs(got[first, last] - len(seen))
            assert error <= (1 if len(seen) < 50 else 0.15 * len(seen))
            errors.append(len(seen) >= 50 and error > 0.05 * len(seen))
    assert sum(errors) <= 0.02 * len(errors)


def test_line_store_opens_few_files(spark, tables_mid, tmp_path):
    target = str(tmp_path)
    files = store_lines(tables_mid, target).collect()
    lines = tables_mid.event_lines
    assert len(files) >= 16 and [row.file_no for row in files] == list(range(1, len(files) + 1))
    stored = spark.read.parquet(*(row.path for row in files))
    assert stored.exceptAll(lines).isEmpty() and lines.exceptAll(stored).isEmpty()
    for column, low, high in (("start_date", "min_date", "max_date"), ("event_id", "min_event_id", "max_event_id")):
        values = [row[0] for row in lines.where(f"{column} IS NOT NULL").select(column).collect()]
        spans = [(row[low], row[high]) for row in files if row[low] is not None]
        fits = {value: sum(a <= value <= b for a, b in spans) for value in set(values)}
        assert sum(fits[value] for value in values) / len(values) <= len(files) / 2
    line = lines.where("start_date IS NOT NULL AND event_id IS NOT NULL").first()
    for search in ({"day": line.start_date}, {"event_id": line.event_id}, {"day": line.start_date, "event_id": line.event_id}):
        wanted = lines
        for column, value in zip(("start_date", "event_id"), (search.get("day"), search.get("event_id"))):
            wanted = wanted if value is None else wanted.where(lines[column] == value)
        found = find_lines(spark, target, **search)
        assert len(found.inputFiles()) < len(files) and found.count() == wanted.count() > 0
    assert find_lines(spark, target, day=dt.date(1900, 1, 1)).isEmpty()


def test_empty_and_undated_lines(spark, tables_odd, tmp_path):
    none = tables_odd.event_lines.limit(0)
    assert store_lines(tables_odd.replace(event_lines=none), str(tmp_path / "none")).isEmpty()
    undated = tables_odd.event_lines.selectExpr("line_id", "CAST(NULL AS BIGINT) AS event_id", "CAST(NULL AS DATE) AS start_date",
                                                "action_type", "total_yield", "is_active", "recorded_at", "notes")
    files = store_lines(tables_odd.replace(event_lines=undated), str(tmp_path / "undated")).collect()
    assert sum(row.lines for row in files) == undated.count() and {row.min_date for row in files} == {None}
    empty = tables_odd.replace(event_lines=none)
    assert all(job(spark, empty).isEmpty() for job in (jobs.harvest_level_shifts, jobs.approx_cycles_per_week_span, jobs.frequent_crop_sequences, jobs.calendar_changes))
