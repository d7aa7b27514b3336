"""Row filters of the reports. Each keeps the raw column so Spark pushes it to the scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.dates import lookback_start, year_start


def filter_active(df: DataFrame, flag: str = "is_active") -> DataFrame:
    """Keep live rows: the flag equals 1 (0, 2 and NULL are not live)."""
    return df.where(F.col(flag) == 1)


def filter_action(df: DataFrame, action: str, column: str = "action_type") -> DataFrame:
    """Keep one action, compared exactly (case and spaces count)."""
    return df.where(F.col(column) == action)


def exclude_actions(df: DataFrame, actions: Iterable[str], column: str = "action_type") -> DataFrame:
    """Drop the listed actions and NULL actions (a NULL fails ``NOT IN``)."""
    return df.where(~F.col(column).isin(list(actions)))


def filter_lookback(df: DataFrame, as_of=None, days: int = 7, column: str = "start_date") -> DataFrame:
    """Keep dates on or after ``as_of`` minus ``days``; there is no upper bound."""
    return df.where(F.col(column) >= lookback_start(as_of, days))


def filter_from_year_start(df: DataFrame, as_of=None, column: str = "start_date") -> DataFrame:
    """Keep dates on or after 1 January of ``as_of``'s year, later years included."""
    return df.where(F.col(column) >= year_start(as_of))


def filter_known_crop(df: DataFrame, column: str = "crop") -> DataFrame:
    """Drop NULL crop names; empty names stay."""
    return df.where(F.col(column).isNotNull())
