"""A stream's published table stays right and cheap to read over many batches."""

from __future__ import annotations

import tempfile

from furrow.streaming.common import UpdateLog


def test_updates_with_replays_and_stored_tables(spark):
    log = UpdateLog(tempfile.mkdtemp(prefix="furrow-updates-"), ["crop"], batches_per_base=3)
    want = {}
    for batch_id in range(8):
        # One crop changes in every batch, one is new, and one without a name changes now and then.
        rows = [("Okra", batch_id), (f"crop {batch_id}", None), *([(None, batch_id)] if batch_id % 4 == 0 else [])]
        if batch_id == 6:
            rows = []
        want.update(rows)
        batch = spark.createDataFrame(rows, "crop string, total int")
        log.publish(batch, batch_id)
        if batch_id in (2, 4):
            log.publish(batch, batch_id)
        if batch_id in (0, 2, 5, 7):
            assert sorted(map(tuple, log.current(spark).collect()), key=str) == sorted(want.items(), key=str)
    # Batches 0 to 5 are in the stored table; only later ones are read beside it.
    plan = log.current(spark)._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "PartitionFilters: [isnotnull(batch_id" in plan


def test_a_stream_without_rows_gives_an_empty_table(spark):
    log = UpdateLog(tempfile.mkdtemp(prefix="furrow-updates-"), ["crop"])
    log.publish(spark.createDataFrame([], "crop string, total int"), 0)
    assert log.current(spark).collect() == [] and log.current(spark).columns == ["crop", "total"]
