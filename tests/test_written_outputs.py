"""Sheets and line tables that jobs write: headings, order, content and replacement."""

from __future__ import annotations

import tempfile
from collections import Counter

from farm_data import AS_OF, scale_dir
from furrow import jobs
from furrow.sources.sinks import read_output


def scratch():
    return tempfile.mkdtemp(prefix="furrow-test-out-")


def test_land_prep_sheet_has_its_headings(spark):
    root = scratch()
    returned = jobs.land_prep_sheet(spark, scale_dir("sf0.001"), as_of=AS_OF, target=root).collect()
    sheet = read_output(spark, root, "land_prep_sheet")
    assert sheet.columns == ["Partition", "Crop", "Planting Date", "Planting Wk-Year", "Status"]
    assert Counter(map(tuple, sheet.collect())) == Counter(tuple(r)[:5] for r in returned)


def test_calendar_sheet_is_in_order(spark):
    root = scratch()
    wide = jobs.calendar_sheet_wide(spark, scale_dir("sf0.001"), as_of=AS_OF, target=root, fmt="parquet")
    sheet = read_output(spark, root, "calendar_sheet")
    assert sheet.columns == ["BLOCKS", "AREA", *wide.columns[3:]]
    assert wide.columns[3:] == sorted(wide.columns[3:])
    assert Counter(map(tuple, sheet.collect())) == Counter(tuple(r)[1:] for r in wide.collect())
    exported = [r["BLOCKS"] for r in jobs.calendar_plans.calendar_sheet_export(wide).select("BLOCKS").collect()]
    assert exported[-1] == "Total"
    assert exported[:-1] == sorted(exported[:-1], key=lambda label: (label is not None, label or ""))


def test_validation_writes_all_three(spark):
    root = scratch()
    source = scale_dir("odd")
    returned = jobs.validate_event_lines(spark, source, target=root).collect()
    assert Counter(map(tuple, returned)) == Counter(map(tuple, jobs.validate_event_lines(spark, source).collect()))
    counts = {r["reason"]: r["lines"] for r in read_output(spark, root, "validation_counts").collect()}
    assert counts == Counter(r["reason"] for r in returned)
    refused = {r["line_id"] for r in returned if r["reason"] != "repeated_line"}
    accepted = [r["line_id"] for r in read_output(spark, root, "accepted_lines").collect()]
    every = {r["line_id"] for r in jobs.dedupe_event_lines(spark, source).collect()}
    assert len(accepted) == len(set(accepted))
    assert set(accepted) == every - refused


def test_deduplicated_lines_replace_the_last_version(spark):
    root = scratch()
    first = jobs.dedupe_event_lines(spark, scale_dir("sf0.001"), target=root).collect()
    again = jobs.dedupe_event_lines(spark, scale_dir("sf0.001"), target=root).collect()
    assert len({r["line_id"] for r in again}) == len(again)
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
