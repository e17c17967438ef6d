"""Structured Streaming jobs over the platform's event log.

Sources are folders (or files) of Parquet event rows, read with a fixed
schema. Every job checkpoints under the session's shared checkpoint
folder and resumes from it; rerunning over the same source changes
nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.operators import compliance as C
from hearthgrid.operators import events as E
from hearthgrid.operators.roles import route_alerts as route
from hearthgrid.sources.buckets import BucketedTable
from hearthgrid.streaming.incremental import append_unseen, event_stream, run_available, stream_folder

HOME_EVENTS_SCHEMA = (
    "event_id bigint, tenant_id string, home_id string, ts timestamp, kind string, "
    "user_id string, action string, version bigint, context string, responsible_role string, "
    "payload string, ingested_at timestamp")

BURST_SCHEMA = ("tenant_id string, home_id string, start_ts timestamp, end_ts timestamp, "
                "n_edits bigint, last_event_id bigint, last_payload string")

VIOLATION_SCHEMA = ("tenant_id string, home_id string, node_id string, norm_id string, "
                    "path string, actual decimal(18,6), bound decimal(18,6)")

ROUTED_SCHEMA = ("event_id bigint, tenant_id string, home_id string, ts timestamp, "
                 "responsible_role string, agent string")


def _kind(kind: str, *cols: str):
    def select(batch: DataFrame) -> DataFrame:
        return (batch.filter(F.col("kind") == kind)
                .select("event_id", *HK, "ts", *cols).distinct())
    return select


def debounce_edits_stream(spark: SparkSession, source: str,
                          gap: _dt.timedelta = E.DEFAULT_EDIT_GAP,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Edit bursts per home, kept exact as late and repeated edits arrive."""
    return run_available(
        spark, source, HOME_EVENTS_SCHEMA, "debounce_edits", _kind("edit", "payload"),
        lambda log, touched: E.debounce_edits(log, gap), BURST_SCHEMA,
        max_files_per_trigger)


def audit_lock_sessions_stream(spark: SparkSession, source: str,
                               timeout: _dt.timedelta = E.DEFAULT_LOCK_TIMEOUT,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lock sessions per home; each home's log is replayed in time order
    whenever new lock events for it arrive, so state is never lost."""
    return run_available(
        spark, source, HOME_EVENTS_SCHEMA, "audit_lock_sessions",
        _kind("lock", "user_id", "action"),
        lambda log, touched: E.audit_lock_sessions(log, timeout), E.LOCK_SESSION_SCHEMA,
        max_files_per_trigger)


def revalidate_saved_homes_stream(spark: SparkSession, source: str, homes: DataFrame,
                                  circuits: DataFrame,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Violations of every saved home, replaced each time the home is saved."""
    def recompute(log: DataFrame, touched: DataFrame) -> DataFrame:
        c = circuits.join(touched, list(HK), "left_semi")
        norms = C.active_norms(homes.join(touched, list(HK), "left_semi"), distinct=False)
        return C.gap_report(c, norms).select(*HK, "node_id", "norm_id", "path", "actual",
                                             "bound")
    return run_available(spark, source, HOME_EVENTS_SCHEMA, "revalidate_saved_homes",
                         _kind("save", "version"), recompute, VIOLATION_SCHEMA,
                         max_files_per_trigger)


def route_alerts_stream(spark: SparkSession, source: str, role_assignments: DataFrame,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Routed alerts appended per micro-batch.

    Alerts already routed are told by their ID from the results of their homes,
    so redelivered ones count once and late ones are routed however late
    they arrive. Each alert is routed against the role table within its
    micro-batch, so no join state is kept. A batch stopped while it was
    written is routed again.
    """
    folder = stream_folder(spark, "route_alerts", source)
    alerts = (event_stream(spark, source, HOME_EVENTS_SCHEMA, max_files_per_trigger)
              .filter(F.col("kind") == "alert"))

    def append(batch: DataFrame, batch_id: int) -> None:
        routed, run_id = BucketedTable(batch.sparkSession, f"{folder}/routed", ROUTED_SCHEMA), f"batch-{batch_id:012d}"
        if not routed.has(run_id):
            append_unseen(routed, batch, run_id, lambda fresh: route(fresh, role_assignments))

    query = (alerts.writeStream.foreachBatch(append)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return BucketedTable(spark, f"{folder}/routed", ROUTED_SCHEMA).read()
