"""Physical plans: filters reach the scan, no Python runs per row, no cross products."""

from __future__ import annotations

import contextlib
import io

import pytest

from farm_data import AS_OF
from furrow.plans import calendar, harvest, land_prep, legend, lines


def explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan_text(df) -> str:
    return explained(df, "formatted")


def optimized_plan(df) -> str:
    text = explained(df, "extended")
    return text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_date_filter_reaches_the_scan(tables_mid):
    text = plan_text(calendar.weekly_activity(tables_mid, AS_OF))
    assert "GreaterThanOrEqual(start_date,2026-01-01)" in text and "EqualTo(is_active,1)" in text
    lp = plan_text(land_prep.land_prep_report(tables_mid, AS_OF))
    assert "GreaterThanOrEqual(start_date,2026-06-08)" in lp and "EqualTo(action_type,PLANTING)" in lp


def test_scans_read_only_needed_columns(tables_mid):
    text = plan_text(legend.crop_legend(tables_mid))
    assert "ReadSchema: struct<event_id:bigint,is_active:int>" in text


@pytest.mark.parametrize("build", [
    lambda t: calendar.activity_calendar(t, AS_OF),
    lambda t: calendar.weekly_totals(t, AS_OF),
    lambda t: calendar.calendar_wide_map(t, AS_OF),
    lambda t: land_prep.land_prep_report(t, AS_OF),
    lambda t: harvest.harvest_by_crop_week(t),
    lambda t: lines.activity_lines(t),
    lambda t: legend.crop_legend(t),
])
def test_no_python_rows_or_cross_products(tables_mid, build):
    text = plan_text(build(tables_mid))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert forbidden not in text


def test_lines_are_summed_before_the_cycle_join(tables_mid):
    """The weekly plan aggregates per cycle before joining the cycle dimension."""
    text = optimized_plan(calendar.weekly_activity(tables_mid, AS_OF))
    join_at = text.find("Join LeftOuter")
    assert join_at > 0
    below = text[join_at:]
    assert "Aggregate [event_id" in below


def test_hot_cycles_are_salted(tables_mid):
    """The line join is one join on cycle and salt, with no second branch over the lines."""
    text = plan_text(lines.activity_lines(tables_mid))
    assert "Union" not in text and "_salt" in text


def test_clean_harvests_are_not_gathered_by_spelling(spark, tables_mid):
    """Most harvests share one spelling, so dealing lines by spelling would give one task most of them."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        text = explained(harvest.clean_harvest_lines(tables_mid), "simple")
    finally:
        spark.conf.set(key, before)
    semi = [line for line in text.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin [action_type" in line for line in semi)
