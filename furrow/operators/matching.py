"""Joins on something other than equal keys: the newest row by a day, and texts that are nearly the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def newest_before(asked: DataFrame, known: DataFrame, key: str, asked_day: str, known_day: str, tiebreak: str) -> DataFrame:
    """Left join each row of ``asked`` to the newest row of ``known`` with its key, on its day or before.

    Of several rows on that day, the one with the greatest ``tiebreak`` is taken, whole: its NULLs aren't
    filled from older rows. Adds a struct ``newest`` of the other columns of ``known``, NULL when there is no
    such row or ``key`` or ``asked_day`` is NULL.

    Both sides are first reduced to one row per key and day, so the window that carries the newest row on
    is bounded by the calendar, however many rows a key has.
    """
    values = F.struct(tiebreak, *(c for c in known.columns if c not in (key, tiebreak)))
    present = F.col(key).isNotNull() & F.col("_day").isNotNull()
    newest = known.withColumn("_day", F.col(known_day)).where(present).groupBy(key, "_day").agg(F.max(values).alias("newest"))
    days = asked.select(key, F.col(asked_day).alias("_day")).where(present).distinct().withColumn("_asked", F.lit(True))
    by_day = Window.partitionBy(key).orderBy("_day", F.col("_asked").asc_nulls_first())
    carried = F.last("newest", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = days.unionByName(newest, allowMissingColumns=True).withColumn("newest", carried).where("_asked")
    return asked.withColumn("_day", F.col(asked_day)).join(found.select(key, "_day", "newest"), [key, "_day"], "left").select(*asked.columns, "newest")


def letter_pairs(text: str):
    """The distinct pairs of neighbouring characters of a text, its two ends included."""
    padded = F.concat(F.lit("\x02"), F.col(text), F.lit("\x03"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, F.lit(2))))


def nearest_text(texts: DataFrame, text: str, standard: DataFrame, name: str, percent: int = 30) -> DataFrame:
    """Left join each row of ``texts`` to the text in ``standard`` that the fewest edits turn it into.

    Edits are insertions, deletions and replacements of single characters, at most ``percent`` (under 50) of the
    standard text's length; ties go to the alphabetically first. ``text`` should be distinct. Adds ``name`` and
    ``edits``, both NULL when nothing fits.

    An edit changes at most two letter pairs, so texts this close share at least one. Only texts that do are
    compared, which finds every match without comparing all texts with all.
    """
    if not 0 <= percent < 50:
        raise ValueError("percent must be from 0 to 49")
    left = texts.select(text, F.explode(letter_pairs(text)).alias("_pair"))
    right = standard.select(name, F.explode(letter_pairs(name)).alias("_pair"))
    candidates = left.join(right, "_pair").select(text, name).distinct().withColumn("edits", F.levenshtein(text, name))
    best = candidates.where(F.col("edits") * 100 <= F.length(name) * percent).groupBy(text).agg(F.min(F.struct("edits", name)).alias("_best"))
    return texts.join(best, text, "left").select(*texts.columns, f"_best.{name}", "_best.edits")
