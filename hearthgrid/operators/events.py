"""Event-log operators in batch form: edit bursts and lock sessions.

The streaming jobs apply these same functions to the homes a micro-batch
touches, so a stream's final result equals the batch result over the
whole log, late rows included.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.session import storage_root

DEFAULT_EDIT_GAP = _dt.timedelta(milliseconds=500)
DEFAULT_LOCK_TIMEOUT = _dt.timedelta(minutes=30)


def events_of(home_events: DataFrame, kind: str, *cols: str) -> DataFrame:
    """Events of one kind, each event_id once."""
    return (home_events.filter(F.col("kind") == kind)
            .select("event_id", *HK, "ts", *cols).distinct())


def debounce_edits(edits: DataFrame, gap: _dt.timedelta = DEFAULT_EDIT_GAP) -> DataFrame:
    """One row per burst of edits in a home. A burst ends when the next edit
    is more than ``gap`` later; edits exactly ``gap`` apart stay together.

    Edits are range-partitioned on home and time, so a home with a large
    share of all edits is split over many tasks. Each piece looks back
    within itself; its first edit takes the previous piece's last time,
    and the burst an edit belongs to is the latest burst start so far,
    carried from earlier pieces through a small per-piece table."""
    micros = int(gap / _dt.timedelta(microseconds=1))
    storage_root(edits.sparkSession)
    pieces = (edits.select(*HK, "event_id", "ts", "payload")
              .repartitionByRange(*HK, "ts", "event_id")
              .withColumn("_piece", F.spark_partition_id())
              .checkpoint())
    in_piece = Window.partitionBy("_piece", *HK).orderBy("ts", "event_id")
    earlier = Window.partitionBy(*HK).orderBy("_piece")
    last_ts = (pieces.groupBy("_piece", *HK).agg(F.max("ts").alias("_last"))
               .select("_piece", *HK, F.lag("_last").over(earlier).alias("_carry_ts")))
    prev = F.coalesce(F.lag("ts").over(in_piece), F.col("_carry_ts"))
    starts = prev.isNull() | ((F.unix_micros("ts") - F.unix_micros(prev)) > micros)
    flagged = (pieces.join(last_ts, ["_piece", *HK])
               .withColumn("_start", F.when(starts, F.col("ts"))))
    carried = (flagged.groupBy("_piece", *HK).agg(F.max("_start").alias("_piece_start"))
               .select("_piece", *HK, F.max("_piece_start").over(
                   earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_start")))
    upto = in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bursts = (flagged.join(carried, ["_piece", *HK])
              .withColumn("burst", F.coalesce(F.max("_start").over(upto),
                                              F.col("_carry_start"))))
    last = F.max_by(F.struct("event_id", "payload"), F.struct("ts", "event_id"))
    return (bursts.groupBy(*HK, "burst")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count("*").cast("bigint").alias("n_edits"), last.alias("last"))
            .select(*HK, "start_ts", "end_ts", "n_edits",
                    F.col("last.event_id").alias("last_event_id"),
                    F.col("last.payload").alias("last_payload")))


LOCK_SESSION_SCHEMA = ("tenant_id string, home_id string, user_id string, start_ts timestamp, "
                       "end_ts timestamp, end_reason string, n_saves bigint, n_conflicts bigint")


def audit_lock_sessions(lock_events: DataFrame,
                        timeout: _dt.timedelta = DEFAULT_LOCK_TIMEOUT) -> DataFrame:
    """Edit sessions rebuilt from each home's lock log, ending by release,
    cancel or going stale; sessions still held end 'open'.

    The state machine is sequential within a home. Events are hashed to
    tasks by home and sorted by home and time inside each task; the state
    machine then streams over the sorted Arrow batches (``mapInPandas``),
    carrying its state from batch to batch and starting afresh at each
    new home, so a task holds one batch at a time however long a home's
    log is.
    """
    # Times are counted in microseconds, which no time zone shifts.
    limit = timeout // _dt.timedelta(microseconds=1)
    cols = ["tenant_id", "home_id", "user_id", "start_ts", "end_ts", "end_reason",
            "n_saves", "n_conflicts"]

    # Defined here so that it is shipped to executors by value.
    def sessions(batches):
        key = holder = start = last = None
        saves = conflicts = 0

        def frame(rows):
            out = pd.DataFrame(rows, columns=cols)
            return out.astype({"start_ts": "Int64", "end_ts": "Int64",
                               "n_saves": "int64", "n_conflicts": "int64"})

        for pdf in batches:
            rows = []
            for tenant, home, ts, user, action in zip(pdf["tenant_id"], pdf["home_id"],
                                                      pdf["ts"], pdf["user_id"],
                                                      pdf["action"]):
                if (tenant, home) != key:
                    if holder is not None:
                        rows.append((*key, holder, start, None, "open", saves, conflicts))
                    key, holder = (tenant, home), None
                if holder is not None and ts - last > limit:
                    rows.append((*key, holder, start, last + limit, "stale", saves, conflicts))
                    holder = None
                if holder is None:
                    if action == "lock":
                        holder, start, last, saves, conflicts = user, ts, ts, 0, 0
                    continue
                if user != holder:
                    conflicts += 1
                    continue
                last = ts
                if action == "save_keep":
                    saves += 1
                elif action in ("save_release", "cancel"):
                    saves += action == "save_release"
                    reason = "release" if action == "save_release" else "cancel"
                    rows.append((*key, holder, start, ts, reason, saves, conflicts))
                    holder = None
            yield frame(rows)
        if holder is not None:
            yield frame([(*key, holder, start, None, "open", saves, conflicts)])

    events = lock_events.select(*HK, "event_id", F.unix_micros("ts").alias("ts"), "user_id", "action")
    return (events.repartition(*HK)
            .sortWithinPartitions(*HK, "ts", "event_id")
            .mapInPandas(sessions, LOCK_SESSION_SCHEMA.replace("_ts timestamp", "_ts bigint"))
            .withColumns({c: F.timestamp_micros(c) for c in ("start_ts", "end_ts")}))
