"""The crop legend and crop colour lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions.labels import crop_or_placeholder, fill_color
from furrow.operators.filters import filter_active, filter_known_crop
from furrow.operators.joins import crops_side


def used_crop_ids(tables) -> DataFrame:
    """Distinct crop ids reached from live lines through their cycles.

    Lines are reduced to distinct cycle ids map-side before the shuffle, so a cycle with many
    lines costs one row; cycles are then reduced to distinct crop ids.
    """
    cycles_used = filter_active(tables.event_lines.select("event_id", "is_active")).select("event_id").distinct()
    return cycles_used.join(tables.farm_events.select("event_id", "crop_id"), "event_id").select("crop_id").distinct()


def color_per_crop(crops: DataFrame) -> DataFrame:
    """One colour per crop name (``''`` shown as ``N/A``): that of its highest crop id, even NULL."""
    named = filter_known_crop(crops).withColumn("crop", crop_or_placeholder("crop"))
    return named.groupBy("crop").agg(
        F.max_by("color_code", "crop_id").alias("color_code"), F.count(F.lit(1)).alias("crop_ids")
    )


def crop_legend(tables, used: DataFrame | None = None) -> DataFrame:
    """Each crop name used by a live line with its display colour, ordered by name.

    No date or action filter applies, so the legend can name crops the calendar lacks. ``used``, the
    crop rows of cycles with live lines, spares a second read where they are known already.
    """
    if used is None:
        used = used_crop_ids(tables).join(crops_side(tables.crops), "crop_id")
    return color_per_crop(used).select("crop", fill_color("color_code").alias("fill_hex")).orderBy("crop")


def crop_color_lookup(tables) -> DataFrame:
    """One display colour per crop name over the whole crop list, with the rows per name."""
    return color_per_crop(tables.crops).select(
        "crop", fill_color("color_code").alias("fill_hex"), F.col("crop_ids").cast("bigint")
    )
