"""The four exported reports on the hand-built farm, against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fixture_tables import AS_OF, fixture_tables
from furrow.plans import calendar, land_prep, legend


@pytest.fixture(scope="module")
def farm(spark):
    return fixture_tables(spark)


def test_land_prep_report(farm):
    rows = [tuple(r) for r in land_prep.land_prep_report(farm, AS_OF).collect()]
    assert rows[0] == ("North A", "Beans", "03 Mar 2025", "10-2025", "Cleared")
    assert sorted(rows[1:4]) == sorted([
        ("South A", "Maize", "01 Apr 2025", "14-2025", "Not Cleared"),
        ("South A", "Maize", "01 Apr 2025", "14-2025", "Not Cleared"),
        ("South A", "Maize", "01 Apr 2025", "14-2025", "Cleared"),
    ])
    assert rows[4:] == [
        (None, "", "02 Jun 2025", "23-2025", "Not Cleared"),
        (None, None, "09 Jun 2025", "24-2025", "Not Cleared"),
        ("North B", "Beans", "01 Jan 2027", "0-2027", "Not Cleared"),
    ]


def test_activity_calendar(farm):
    rows = calendar.activity_calendar(farm, AS_OF).collect()
    assert len(rows) == 4 * (52 + 52)
    occupied = {
        (r["block_label"], r["year"], r["week"]): (r["area"], r["cell_text"], r["cell_yield"], r["fill_hex"], r["emphasis"])
        for r in rows
        if r["cell_text"] is not None or r["cell_yield"] is not None or r["fill_hex"] != "E0E0E0"
    }
    d = Decimal
    assert occupied == {
        (None, 2025, 23): (d("1.00"), "P-", None, "123456", True),
        (None, 2025, 24): (d("1.00"), "P-", None, "E0E0E0", True),
        ("North A", 2025, 10): (d("2.50"), "P-B", None, "00AA00", True),
        ("North A", 2025, 19): (d("2.50"), None, d("15.00"), "00AA00", False),
        ("North A", 2025, 40): (d("2.50"), None, d("2.00"), "00AA00", False),
        ("North B", 2025, 9): (d("2.50"), "P-B", None, "00AA00", True),
        ("North B", 2025, 19): (d("2.50"), None, d("7.00"), "00AA00", False),
        ("North B", 2025, 20): (d("2.50"), None, None, "00AA00", False),
        ("South A", 2025, 14): (d("4.00"), "P-M", None, "FFCC00", True),
        ("South A", 2025, 28): (d("4.00"), None, d("20.00"), "FFCC00", False),
        ("South A", 2025, 32): (d("4.00"), "U-K", None, "E0E0E0", True),
        ("South A", 2025, 36): (d("4.00"), None, None, "006600", False),
    }


def test_weekly_totals(farm):
    rows = {(r["year"], r["week"]): r["total_yield"] for r in calendar.weekly_totals(farm, AS_OF).collect()}
    assert len(rows) == 104
    nonzero = {k: v for k, v in rows.items() if v != 0}
    assert nonzero == {(2025, 19): Decimal("22.00"), (2025, 28): Decimal("20.00"), (2025, 40): Decimal("2.00")}


def test_crop_legend(farm):
    rows = [tuple(r) for r in legend.crop_legend(farm).collect()]
    assert rows == [("Beans", "006600"), ("Kale", "E0E0E0"), ("Maize", "FFCC00"), ("N/A", "123456"), ("Peas", "0000FF")]


def test_reconciliation_law(farm):
    for r in calendar.calendar_reconciliation(farm, AS_OF).collect():
        assert r["harvested"] == r["displayed"] + r["off_grid"] + r["overwritten"]
    by_year = {r["year"]: r for r in calendar.calendar_reconciliation(farm, AS_OF).collect()}
    assert by_year[2025]["off_grid"] == Decimal("3.00")
    assert by_year[2025]["overwritten"] == Decimal("13.00")


def test_block_area_takes_earliest(farm):
    areas = {r["block_label"]: r["area"] for r in calendar.block_area(farm, AS_OF).collect()}
    assert areas == {"North A": Decimal("2.50"), "North B": Decimal("2.50"), "South A": Decimal("4.00"), None: Decimal("1.00")}
