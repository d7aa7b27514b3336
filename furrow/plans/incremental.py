"""Incremental maintenance of stored report tables.

``WeeklyActivityStore`` keeps the weekly activity sums current as batches of lines arrive:
each batch's new lines (line ids never applied before) are summed into delta groups and merged
into the stored table by group key. The table is stored by calendar year, and only the years a batch
has lines of are read and written again. Progress is a committed record per batch, written last together
with the new versions of its years, so a batch interrupted before its record is simply applied
again on restart, and a batch already recorded is skipped.

``CalendarSnapshot`` keeps a published calendar current across daily runs by committing only the
cells that changed (inserted, updated or deleted) as a change set. Readers apply the change sets
since the last whole version, which is written again after every few change sets.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.dates import calendar_year, month_name_of
from furrow.operators.calendar import SUM_TYPE, WEEKLY_KEYS, per_cycle_week, year_list
from furrow.operators.joins import cycle_dimension, join_cycles
from furrow.operators.lines import distinct_lines, with_date_parts
from furrow.plans import calendar as calendar_plans
from furrow.sources.sinks import Written, commit, latest, manifest, new_run_id

GROUP_KEYS = [k for k in WEEKLY_KEYS if k != "month_name"] + ["month"]
GROUP_SCHEMA = (
    "block_label string, area decimal(18,2), crop string, color_code string, action_type string, "
    f"year int, week int, month int, total_yield {SUM_TYPE}"
)


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class WeeklyActivityStore:
    """Weekly activity sums stored under ``root`` and merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _progress(self) -> DataFrame:
        return manifest(self.spark, self.root).where(F.col("name") == "weekly_activity")

    def applied_batches(self) -> list[int]:
        return sorted(int(r["part"]) for r in self._progress().select("part").distinct().collect())

    def current_groups(self, years: list[int] | None = None) -> DataFrame:
        """The stored groups, of all years or only of ``years``; empty where nothing is stored."""
        paths = [v["path"] for v in latest(self.spark, self.root, "weekly_year") if years is None or int(v["part"]) in years]
        if not paths:
            return self.spark.createDataFrame([], GROUP_SCHEMA)
        return self.spark.read.schema(GROUP_SCHEMA).parquet(*paths)

    def current(self) -> DataFrame:
        """The stored table with the weekly activity columns."""
        if not self.applied_batches():
            raise FileNotFoundError(f"nothing applied under {self.root}")
        return self.current_groups().withColumn("month_name", month_name_of("month")).select(*WEEKLY_KEYS, "total_yield")

    def _seen_ids(self, batches: list[int], years: list[int], first: int, last: int) -> DataFrame:
        """Line ids from ``first`` to ``last`` applied by ``batches``, read from the folders of ``years`` only."""
        try:
            seen = self.spark.read.schema("line_id bigint, batch bigint, for_year int").parquet(f"{self.root}/seen")
        except AnalysisException:
            return self.spark.createDataFrame([], "line_id bigint")
        wanted = F.col("for_year").isin(years) & F.col("batch").isin(batches) & F.col("line_id").between(first, last)
        return seen.where(wanted).select("line_id")

    def _store_fresh(self, filtered: DataFrame, applied: list[int], batch_id: int) -> DataFrame | None:
        """The lines of ``filtered`` never applied before, each once, stored for the steps that follow; None without lines."""
        spans = filtered.groupBy(calendar_year("start_date").alias("year")).agg(F.min("line_id").alias("first"), F.max("line_id").alias("last")).collect()
        if not spans:
            return None
        # A copy of a line has the line's id and date, so only ids of the batch's own years and id range can repeat.
        seen = self._seen_ids(applied, [s["year"] for s in spans], min(s["first"] for s in spans), max(s["last"] for s in spans))
        # Dealt out by line id once, the lines need no further shuffle to drop copies and seen ids.
        fresh = distinct_lines(filtered.repartition("line_id")).join(seen, "line_id", "left_anti")
        path = f"{self.root}/fresh/batch={batch_id}/attempt={uuid.uuid4().hex[:8]}"
        fresh.write.parquet(path)
        return self.spark.read.schema(fresh.schema).parquet(path)

    def apply(self, tables, batch_lines: DataFrame, batch_id: int, as_of=None) -> bool:
        """Merge one batch of raw lines; returns False when the batch was already applied."""
        applied = self.applied_batches()
        if batch_id in applied:
            return False
        fresh = self._store_fresh(calendar_plans.calendar_line_filter(tables.replace(event_lines=batch_lines), as_of), applied, batch_id)
        years = year_list(fresh.select(calendar_year("start_date").alias("year"))) if fresh is not None else []
        run_id = new_run_id()
        path = f"{self.root}/weekly/batch={batch_id}/run={run_id}"
        if years:
            # The batch's sums per cycle and week go into the stored groups directly: one shuffle by group key.
            delta = join_cycles(per_cycle_week(with_date_parts(fresh)), cycle_dimension(tables))
            both = self.current_groups(years).unionByName(delta.select(*GROUP_KEYS, "total_yield"))
            merged = both.groupBy(*GROUP_KEYS).agg(F.sum("total_yield").cast(SUM_TYPE).alias("total_yield"))
            merged.withColumn("for_year", F.col("year")).write.partitionBy("for_year").parquet(path)
            ids = fresh.select("line_id", F.lit(batch_id).cast("long").alias("batch"), calendar_year("start_date").alias("for_year"))
            ids.write.mode("append").partitionBy("for_year").parquet(f"{self.root}/seen")
        written = [Written("weekly_year", run_id, f"{path}/for_year={year}", "parquet", str(year)) for year in years]
        commit(self.spark, self.root, [*written, Written("weekly_activity", run_id, path, "parquet", str(batch_id))])
        return True


CALENDAR_KEYS = ["block_label", "year", "week"]
CALENDAR_VALUES = ["area", "cell_text", "cell_yield", "fill_hex", "emphasis"]


class CalendarSnapshot:
    """A published calendar kept current by committed change sets of cells.

    After every ``changes_per_base`` change sets the whole calendar is stored once more, so a read
    never takes more change sets than that, however long the calendar has been published.
    """

    def __init__(self, spark: SparkSession, root: str, changes_per_base: int = 30):
        self.spark = spark
        self.root = root.rstrip("/")
        self.changes_per_base = changes_per_base

    def _versions(self) -> list[str]:
        """Folders of the newest whole calendar, if any, and of the change sets after it."""
        m = manifest(self.spark, self.root)
        base = m.where(F.col("name") == "calendar_base").agg(F.max(F.struct("run_id", "path")).alias("b")).first()["b"]
        changes = m.where((F.col("name") == "calendar_changes") & (F.col("run_id") > (base["run_id"] if base else "")))
        return ([base["path"]] if base else []) + [r["path"] for r in changes.select("path").collect()]

    def current(self) -> DataFrame:
        """The published calendar: the latest change of every cell, deleted cells left out."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"nothing published under {self.root}")
        changes = self.spark.read.parquet(*versions)
        latest_change = changes.groupBy(*CALENDAR_KEYS).agg(F.max_by(F.struct("op", *CALENDAR_VALUES), "run_id").alias("v"))
        live = latest_change.where(F.col("v.op") == "upsert")
        return live.select(*CALENDAR_KEYS[:1], F.col("v.area").alias("area"), *CALENDAR_KEYS[1:],
                           *[F.col(f"v.{c}").alias(c) for c in CALENDAR_VALUES[1:]])

    def merge(self, calendar: DataFrame) -> int:
        """Commit the cells of ``calendar`` that differ from the published table; return their number."""
        new = calendar.select(*CALENDAR_KEYS, *CALENDAR_VALUES)
        versions = self._versions()
        if not versions:
            diff = new.withColumn("op", F.lit("upsert"))
        else:
            old = self.current().select(*CALENDAR_KEYS, *CALENDAR_VALUES)
            j = new.alias("n").join(old.alias("o"), null_safe_on(new, old, CALENDAR_KEYS), "full_outer")
            in_new = F.col("n.year").isNotNull()
            in_old = F.col("o.year").isNotNull()
            same = None
            for c in CALENDAR_VALUES:
                e = F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
                same = e if same is None else same & e
            op = F.when(in_new & (~in_old | ~same), F.lit("upsert")).when(~in_new & in_old, F.lit("delete"))
            diff = j.select(
                *[F.when(in_new, F.col(f"n.{k}")).otherwise(F.col(f"o.{k}")).alias(k) for k in CALENDAR_KEYS],
                *[F.when(in_new, F.col(f"n.{c}")).alias(c) for c in CALENDAR_VALUES],
                op.alias("op"),
            ).where(F.col("op").isNotNull())
        run_id = new_run_id()
        path = f"{self.root}/changes/run={run_id}"
        diff.withColumn("run_id", F.lit(run_id)).write.parquet(path)
        written = self.spark.read.parquet(path).count()
        if written:
            commit(self.spark, self.root, [Written("calendar_changes", run_id, path, "parquet")])
            if len(versions) >= self.changes_per_base:
                self._write_base()
        return written

    def _write_base(self) -> None:
        run_id = new_run_id()
        path = f"{self.root}/base/run={run_id}"
        whole = self.current().withColumn("op", F.lit("upsert")).withColumn("run_id", F.lit(run_id))
        whole.write.parquet(path)
        commit(self.spark, self.root, [Written("calendar_base", run_id, path, "parquet")])
