"""Every report with a reference statement equals it, at sf0.01 and on the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import datetime as dt
import inspect

import pytest

from compare import assert_same_rows
from farm_data import AS_OF, scale_dir
from furrow import jobs
from furrow.plans.reference_sql import available, parameters, reference_sql

HISTORY = [dt.date(2026, 1, 5) + dt.timedelta(days=7 * i) for i in range(26)]
NAMES = [n for n in available() if hasattr(jobs, n)]


def run_job(spark, name, folder):
    fn = getattr(jobs, name)
    params = inspect.signature(fn).parameters
    if name == "calendar_snapshot_merge":
        return fn(spark, folder, as_of_dates=["2026-06-08", AS_OF])
    if "as_of" in params:
        return fn(spark, folder, as_of=AS_OF)
    if "as_of_dates" in params:
        return fn(spark, folder, as_of_dates=HISTORY)
    return fn(spark, folder)


def statement(name):
    return reference_sql(name, **({"as_of": AS_OF} if "as_of" in parameters(name) else {}))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_mid(spark, duck_mid, name):
    assert_same_rows(run_job(spark, name, scale_dir("sf0.01")), duck_mid, statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, duck_odd, name):
    assert_same_rows(run_job(spark, name, scale_dir("odd")), duck_odd, statement(name))


def test_every_statement_has_a_job():
    assert set(available()) <= {n for n in dir(jobs) if not n.startswith("_")}


def test_snapshot_merge_matches_calendar(spark, duck_mid):
    df = jobs.calendar_snapshot_merge(spark, scale_dir("sf0.01"), as_of_dates=["2026-06-08", AS_OF])
    assert_same_rows(df, duck_mid, reference_sql("activity_calendar", as_of=AS_OF))


def test_ordered_outputs(spark, duck_mid):
    """Row order is part of the land-preparation report and the legend."""
    lp = jobs.land_prep_report(spark, scale_dir("sf0.01"), as_of=AS_OF).collect()
    dates = [dt.datetime.strptime(r["planting_date"], "%d %b %Y").date() for r in lp]
    assert dates == sorted(dates)
    legend = [r["crop"] for r in jobs.crop_legend(spark, scale_dir("sf0.01")).collect()]
    assert legend == sorted(legend)
    cal = jobs.activity_calendar(spark, scale_dir("sf0.01"), as_of=AS_OF).collect()
    keys = [((r["block_label"] is not None), r["block_label"] or "", r["year"], r["week"]) for r in cal]
    assert keys == sorted(keys)
