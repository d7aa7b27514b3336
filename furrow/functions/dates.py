"""Calendar and display forms of dates, as Spark Columns.

Weeks in the reports are Monday-first weeks of the calendar year, numbered 0 to 53: the ISO
week, except that January days still in the previous year's last ISO week are week 0 and
December days already in ISO week 1 are week 53. The calendar grid shows weeks 1 to the ISO week
count of the year (the ISO week of 28 December), so weeks 0 and 53 of a 52-week year fall off it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_column(as_of=None) -> Column:
    """The report date as a Column: a literal date, or today's date when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def iso_week(d: ColumnOrName) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(_col(d))


def calendar_week(d: ColumnOrName) -> Column:
    """Monday-first week of the calendar year, 0 to 53 (see the module notes)."""
    d = _col(d)
    w = F.weekofyear(d)
    return (
        F.when((F.month(d) == 1) & (w >= 52), F.lit(0))
        .when((F.month(d) == 12) & (w == 1), F.lit(53))
        .otherwise(w)
        .cast("int")
    )


def calendar_year(d: ColumnOrName) -> Column:
    """Calendar year, not the ISO week-year."""
    return F.year(_col(d))


def month_name(d: ColumnOrName) -> Column:
    """Full English month name, such as ``January``."""
    return F.date_format(_col(d), "MMMM")


def month_name_of(month: ColumnOrName) -> Column:
    """Full English name of a month number 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMMM")


def display_date(d: ColumnOrName) -> Column:
    """Day, abbreviated English month and year, such as ``05 Sep 2025``."""
    return F.date_format(_col(d), "dd MMM yyyy")


def week_year_label(week: ColumnOrName, year: ColumnOrName) -> Column:
    """Unpadded ``week-year``, such as ``9-2025`` or ``0-2027``."""
    return F.concat(_col(week).cast("string"), F.lit("-"), _col(year).cast("string"))


def week_header(week: ColumnOrName) -> Column:
    """Column header of a calendar week, such as ``Wk 9``."""
    return F.concat(F.lit("Wk "), _col(week).cast("string"))


def iso_monday(d: ColumnOrName) -> Column:
    """Monday of the date's ISO week."""
    return F.trunc(_col(d), "week")


def weeks_in_year(year: ColumnOrName) -> Column:
    """Number of week columns a year gets: the ISO week of 28 December, 52 or 53."""
    return F.weekofyear(F.make_date(_col(year), F.lit(12), F.lit(28))).cast("int")


def week_monday(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Monday of ISO week ``week`` of ``year``; it can fall in the previous December."""
    first_monday = F.trunc(F.make_date(_col(year), F.lit(1), F.lit(4)), "week")
    return F.date_add(first_monday, (_col(week) - 1) * 7)


def header_month(year: ColumnOrName, week: ColumnOrName) -> Column:
    """Month number under which a calendar week is grouped: its Monday's month, with a Monday
    in the previous December counted as January."""
    return F.month(F.greatest(week_monday(year, week), F.make_date(_col(year), F.lit(1), F.lit(1))))


def year_start(as_of=None) -> Column:
    """1 January of the report date's year."""
    return F.trunc(as_of_column(as_of), "year")


def lookback_start(as_of=None, days: int = 7) -> Column:
    """The report date minus ``days`` days."""
    return F.date_sub(as_of_column(as_of), days)


def on_grid(year: ColumnOrName, week: ColumnOrName) -> Column:
    """True when a (year, week) has a column in the calendar grid."""
    return (_col(week) >= 1) & (_col(week) <= weeks_in_year(year))
