"""Column helpers against direct Python definitions, for every day of 2000 to 2100."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from furrow.functions import dates, labels


def monday_first_week(d: dt.date) -> int:
    """Week of the year, Monday first, 0 to 53: week 1 is the first week with four or more days
    in the year; days before it are week 0; the count never rolls into the next year."""
    jan1 = dt.date(d.year, 1, 1)
    first_monday_on_or_before = jan1 - dt.timedelta(days=jan1.weekday())
    week = (d - first_monday_on_or_before).days // 7
    return week + (1 if jan1.weekday() <= 3 else 0)


@pytest.fixture(scope="module")
def days(spark):
    start, end = dt.date(2000, 1, 1), dt.date(2100, 12, 31)
    return spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}')) AS d")


def test_calendar_week_every_day(days):
    got = {r["d"]: (r["w"], r["y"], r["iso"], r["monday"]) for r in days.select(
        "d",
        dates.calendar_week("d").alias("w"),
        dates.calendar_year("d").alias("y"),
        dates.iso_week("d").alias("iso"),
        dates.iso_monday("d").alias("monday"),
    ).collect()}
    for d, (w, y, iso, monday) in got.items():
        assert w == monday_first_week(d), d
        assert y == d.year
        assert iso == d.isocalendar()[1]
        assert monday == d - dt.timedelta(days=d.weekday())


def test_weeks_in_year_and_week_monday(spark):
    years = spark.range(2000, 2101).select(F.col("id").cast("int").alias("y"))
    spine = years.select("y", F.explode(F.sequence(F.lit(1), dates.weeks_in_year("y"))).alias("w"))
    got = spine.select("y", "w", dates.week_monday("y", "w").alias("m")).collect()
    expected = {(y, w) for y in range(2000, 2101) for w in range(1, dt.date(y, 12, 28).isocalendar()[1] + 1)}
    assert {(r["y"], r["w"]) for r in got} == expected
    for r in got:
        assert r["m"] == dt.date.fromisocalendar(r["y"], r["w"], 1)


def test_display_forms(spark):
    row = spark.createDataFrame([(dt.date(2025, 9, 5),)], "d date").select(
        dates.display_date("d").alias("a"),
        dates.month_name("d").alias("b"),
        dates.week_year_label(F.lit(0), F.lit(2027)).alias("c"),
        dates.week_header(F.lit(9)).alias("e"),
    ).first()
    assert tuple(row) == ("05 Sep 2025", "September", "0-2027", "Wk 9")


def test_label_and_colour_rules(spark):
    rows = [("North", "A", "#12#34", "PLANTING", "beans"), (None, "A", None, "UPROOTING", ""), ("North", None, "", "HARVESTING", None), ("B", "C", "green", "PLANTING", None)]
    df = spark.createDataFrame(rows, "b string, p string, c string, a string, crop string")
    got = [tuple(r) for r in df.select(
        labels.block_label("b", "p"), labels.fill_color("c"), labels.cell_text("a", "crop"), labels.crop_or_placeholder("crop")
    ).collect()]
    assert got == [
        ("North A", "1234", "P-b", "beans"),
        (None, "E0E0E0", "U-", "N/A"),
        (None, "E0E0E0", None, None),
        ("B C", "green", "P-", None),
    ]


def test_name_key(spark):
    # Crop spellings made up for the test: case, spacing, a combining accent and a non-break space.
    names = ["Pak Cho\u00ef", "pak  cho\u00ef", " PAK CHO\u00cf ", "Pak Choi\u0308", "pak\u00a0cho\u00ef", None]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(labels.name_key("n")).collect()]
    expected = [None if n is None else " ".join(unicodedata.normalize("NFC", n).split()).lower() for n in names]
    assert got == expected
    assert len(set(got[:5])) == 1
