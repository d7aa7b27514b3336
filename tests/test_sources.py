"""Typed scans: source names are mapped once, types are declared, mismatches are rejected."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from farm_data import scale_dir
from furrow import jobs
from furrow.sources.schemas import SCHEMAS, TABLE_NAMES
from furrow.sources.tables import ParquetSource, conform, scan_query, scan_tables


def test_source_spellings_are_mapped(spark):
    folder = tempfile.mkdtemp(prefix="furrow-test-source-")
    stamp = dt.datetime(2025, 1, 1)
    spark.createDataFrame([(1, 2, 3, stamp)], "event_id long, block_id long, crop_id long, created_at timestamp").write.parquet(f"{folder}/events.parquet")
    spark.createDataFrame([(2, 9, "A", Decimal("1.50"))], "id long, block_id long, partion_name string, area decimal(10,2)").write.parquet(f"{folder}/company_map.parquet")
    spark.createDataFrame([(9, "North")], "block_id int, block_name string").write.parquet(f"{folder}/blocks.parquet")
    spark.createDataFrame(
        [(7, 1, dt.date(2025, 1, 2), "PLANTING", Decimal("3.00"), 1, stamp, None)],
        "line_id long, event_id long, start_date date, action_type string, total_yeild decimal(10,2), is_active int, recorded_at timestamp, notes string",
    ).write.parquet(f"{folder}/event_lines.parquet")
    for name in ["crops", "crops_yield_project", "land_prep_batches"]:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    tables = scan_tables(spark, ParquetSource(folder))
    for name, df in tables.items():
        assert df.schema == SCHEMAS[name], name
    assert tables.farm_events.first()["partition_id"] == 2
    assert tables.company_map.first()["partition_name"] == "A"
    assert tables.event_lines.first()["total_yield"] == Decimal("3.00")
    assert tables.farm_blocks.first()["block_id"] == 9


def test_unrelated_table_is_rejected(spark):
    df = spark.createDataFrame([(1, "click")], "event_id long, kind string")
    with pytest.raises(ValueError, match="does not match"):
        conform(df, "farm_events")


def test_incompatible_type_is_rejected(spark):
    df = spark.createDataFrame([("x", 1, "A", "big")], "id string, block_id long, partition_name string, area string")
    with pytest.raises(ValueError, match="id is string"):
        conform(df, "company_map")


def test_extract_folder_scans_typed(spark):
    tables = scan_tables(spark, scale_dir("sf0.001"))
    assert [name for name, _ in tables.items()] == list(TABLE_NAMES)
    for name, df in tables.items():
        assert df.schema == SCHEMAS[name]


def test_source_query(spark):
    df = scan_query(spark, scale_dir("sf0.001"), "SELECT count(*) AS n FROM event_lines WHERE is_active = 1")
    assert df.columns == ["n"] and df.first()["n"] > 0
    assert jobs.source_query_extract(spark, scale_dir("sf0.001")).columns == ["crop", "color_code"]


def test_ingest_writes_typed_tables(spark):
    target = tempfile.mkdtemp(prefix="furrow-test-ingest-")
    counts = {r["table_name"]: r["row_count"] for r in jobs.ingest_source_tables(spark, scale_dir("sf0.001"), target).collect()}
    direct = {name: df.count() for name, df in scan_tables(spark, scale_dir("sf0.001")).items()}
    assert counts == direct
