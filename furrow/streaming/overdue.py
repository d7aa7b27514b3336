"""An alarm for each planted cycle whose harvest does not come in time.

The first planting and first harvest of each cycle are kept as state. Cycles are kept in groups, so that a
batch of lines is handled group by group and not cycle by cycle. A group has a timer for the first day after
one of its harvests was due. The timer runs on the time of the whole stream, so the alarm comes when that day
passes, whether or not the cycle has another line.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from furrow.functions.labels import HARVESTING, PLANTING
from furrow.streaming.alerts import start_to_files

WAIT_DAYS = 90
# Rows keyed in the very moment that the stream has reached count as late and are dropped, so the
# stream's time stays a second behind and the timers go off a second early.
SLACK = dt.timedelta(seconds=1)
# Groups of cycles. A batch rewrites the state of each group it has lines of, about 30 bytes a cycle. A
# checkpoint belongs to one number of groups.
GROUPS = 2048

ALARM_SCHEMA = "event_id bigint, planted_on date, due_date date"
STATE_SCHEMA = "cycles binary"
DAY = 86_400_000_000
# One cycle: its first planting (when it was keyed, in microseconds since 1970, its line and its day), the day its
# first harvest was keyed, and whether its alarm was raised, which keeps it from coming twice. Days count from 1970.
CYCLE = np.dtype([("event_id", "<i8"), ("keyed_at", "<i8"), ("line_id", "<i8"), ("planted_on", "<i4"), ("harvest_keyed_on", "<i4"), ("raised", "?")])
NO_PLANTING, NO_HARVEST = np.iinfo("<i8").max, np.iinfo("<i4").max


def overdue_harvests(lines: DataFrame, wait_days: int = WAIT_DAYS) -> DataFrame:
    """Cycles without a harvest keyed by their due date, each once: ``event_id, planted_on, due_date``.

    A harvest is due ``wait_days`` after planting, or on the day the planting was keyed if that is later. Lines
    should arrive in the order in which they were keyed. A later harvest doesn't take an alarm back.
    """
    keyed = F.col("recorded_at").cast("timestamp")
    counted = (F.col("is_active") == 1) & F.col("event_id").isNotNull() & F.col("start_date").isNotNull() & F.col("action_type").isin(PLANTING, HARVESTING)
    # The condition names the time column so that it is applied after the stream's time is taken from all lines.
    in_use = F.when(F.col("keyed").isNotNull(), counted).otherwise(False)
    events = lines.withColumn("keyed", keyed).withWatermark("keyed", f"{int(SLACK.total_seconds())} seconds").where(in_use).select(
        F.pmod(F.xxhash64("event_id"), F.lit(GROUPS)).cast("int").alias("group"), "event_id", "keyed", "line_id",
        F.unix_micros("keyed").alias("keyed_at"), F.unix_date("start_date").alias("planted_on"), (F.col("action_type") == PLANTING).alias("planting"))

    def update(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cycles = np.frombuffer(state.get[0] if state.exists else b"", CYCLE).copy()
        for part in rows if not state.hasTimedOut else ():
            cycles = with_lines(cycles, part)
        due = np.maximum(cycles["planted_on"].astype("i8") + wait_days, cycles["keyed_at"] // DAY)
        waiting = (cycles["keyed_at"] != NO_PLANTING) & ~cycles["raised"] & (cycles["harvest_keyed_on"] > due)
        passed_ms = (due + 1) * (DAY // 1000) - int(SLACK.total_seconds() * 1000)
        overdue = waiting & (passed_ms <= state.getCurrentWatermarkMs())
        cycles["raised"] |= overdue
        state.update((cycles.tobytes(),))
        if (waiting & ~overdue).any():
            # A timer goes off once the stream's time is past it.
            state.setTimeoutTimestamp(int(passed_ms[waiting & ~overdue].min()) - 1)
        if overdue.any():
            yield pd.DataFrame({"event_id": cycles["event_id"][overdue], "planted_on": _dates(cycles["planted_on"][overdue]), "due_date": _dates(due[overdue])})

    return events.groupBy("group").applyInPandasWithState(update, ALARM_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def with_lines(cycles: np.ndarray, lines: pd.DataFrame) -> np.ndarray:
    """The cycles with the first planting and first harvest of ``lines`` taken in, one row per cycle."""
    planting = lines["planting"].to_numpy(dtype=bool)
    new = np.zeros(len(lines), CYCLE)
    for column in ("event_id", "line_id", "planted_on"):
        new[column] = lines[column]
    new["keyed_at"] = np.where(planting, lines["keyed_at"], NO_PLANTING)
    new["harvest_keyed_on"] = np.where(planting, NO_HARVEST, lines["keyed_at"] // DAY)
    both = np.concatenate([cycles, new])
    both = both[np.lexsort((both["line_id"], both["keyed_at"], both["event_id"]))]
    starts = np.flatnonzero(np.diff(both["event_id"], prepend=both["event_id"][:1] - 1))
    merged = both[starts]
    merged["harvest_keyed_on"] = np.minimum.reduceat(both["harvest_keyed_on"], starts)
    merged["raised"] = np.logical_or.reduceat(both["raised"], starts)
    return merged


def _dates(days: np.ndarray) -> list[dt.date]:
    return days.astype("datetime64[D]").tolist()


def start_overdue_harvests(lines: DataFrame, target: str, checkpoint: str, wait_days: int = WAIT_DAYS, available_now: bool = False) -> StreamingQuery:
    """Write the alarms to files below ``target``; a restart goes on from ``checkpoint``."""
    return start_to_files(overdue_harvests(lines, wait_days), target, checkpoint, available_now)
