"""First-harvest curve, harvest versions and cleaned harvests on farms made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from fixture_tables import fixture_tables
from furrow import jobs
from furrow.plans.cycles import first_harvest_curve
from furrow.plans.harvest import harvest_by_crop_week
from furrow.sources.sinks import read_output
from furrow.sources.schemas import SCHEMAS

D = dt.date
STAMP = dt.datetime(2025, 1, 1)


def farm(spark, lines, crop=1):
    """Lines as (cycle, day, action) or with a yield and time keyed; every cycle grows the same crop."""
    rows = [(i, e, day, action, *(rest[:1] or [None]), 1, *(rest[1:] or [STAMP]), None) for i, (e, day, action, *rest) in enumerate(lines)]
    cycles = [(e, 10, crop, STAMP) for e in sorted({line[0] for line in lines if line[0] is not None})]
    return fixture_tables(spark, rows).replace(farm_events=spark.createDataFrame(cycles, SCHEMAS["farm_events"]))


def test_first_harvest_curve_by_hand(spark):
    start = D(2025, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    lines = [(e, start, "PLANTING") for e in range(1, 7)] + [
        (1, day(-3), "HARVESTING"), (1, day(10), "HARVESTING"), (1, day(12), "HARVESTING"),  # waits 10 days; the harvest before planting is another crop's
        (2, day(10), "HARVESTING"), (2, day(5), "UPROOTING"),  # harvested after 10 days, whatever was uprooted before
        (3, day(15), "UPROOTING"),  # given up after 15 days
        (4, day(20), "HARVESTING"),
        (5, day(40), "HARVESTING"),  # not yet known: waits until day 30
        (6, day(0), "harvest"), (None, start, "PLANTING"),
        (7, start, "HARVESTING"),  # never planted
    ]
    got = [tuple(row) for row in first_harvest_curve(farm(spark, lines), day(30)).orderBy("days").collect()]
    # 2 of 6 after 10 days; cycle 3 leaves; 1 of the 3 left after 20 days.
    assert [row[:4] for row in got] == [("Beans", 10, 6, 2), ("Beans", 20, 3, 1)]
    assert [row[4] for row in got] == pytest.approx([4 / 6, 4 / 6 * 2 / 3]) and {row[5] for row in got} == {20}


def test_no_median_while_most_still_wait(spark):
    lines = [(e, D(2025, 1, 1), "PLANTING") for e in range(3)] + [(0, D(2025, 1, 1), "HARVESTING")]
    assert [tuple(row)[1:4] + (row.median_days,) for row in first_harvest_curve(farm(spark, lines), D(2025, 2, 1)).collect()] == [(0, 3, 1, None)]


def test_any_day_equals_the_lines_known_by_then(spark, tables_odd, tmp_path):
    target = str(tmp_path)
    jobs.harvest_week_versions(spark, tables_odd, target)
    for day in ("2023-06-01", "2025-01-31", "2030-01-01"):
        known = tables_odd.replace(event_lines=tables_odd.event_lines.where(f"CAST(recorded_at AS DATE) <= DATE '{day}'"))
        assert sorted(map(str, jobs.harvest_week_on(spark, target, day).collect())) == sorted(map(str, harvest_by_crop_week(known).collect()))


def test_clean_and_rejected_lines_are_written_apart(spark, tmp_path):
    day = D(2025, 3, 4)
    lines = [(1, day, action, amount and Decimal(amount)) for action, amount in [
        ("HARVESTING", "2.00"), ("HARVESTING", "2.00"), ("HARVESTING", None), ("harvest ", "3.00"), ("HARVESTIN", "201.00"), ("HARVESTING", "-1.00"), ("HARROWING", "9.00")]]
    weekly = jobs.clean_weekly_harvest(spark, farm(spark, lines), target=str(tmp_path)).collect()
    assert [tuple(row) for row in weekly] == [(2025, 10, *map(Decimal, ("3.00", "204.00", "200.00", "7.00")), 4)]
    written = read_output(spark, str(tmp_path), "clean_harvest_lines").collect()
    assert sorted(row.line_id for row in written) == [0, 1, 2, 3] and {row.action_type for row in written} == {"HARVESTING"}
    rejected = read_output(spark, str(tmp_path), "rejected_harvest_lines").collect()
    assert {row.line_id: row.reason for row in rejected} == {4: "too_large", 5: "non_positive"}
