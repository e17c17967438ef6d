"""Streaming jobs over a fleet root: the event log is the stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.sources.tables import Fleet
from hearthgrid.streaming import jobs as J


def events_source(root: str) -> str:
    return f"{root.rstrip('/')}/home_events.parquet"


def debounce_edits(spark: SparkSession, root: str) -> DataFrame:
    return J.debounce_edits_stream(spark, events_source(root))


def audit_lock_sessions(spark: SparkSession, root: str) -> DataFrame:
    return J.audit_lock_sessions_stream(spark, events_source(root))


def revalidate_saved_homes_stream(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return J.revalidate_saved_homes_stream(spark, events_source(root), f.homes, f.circuits)


def route_alerts(spark: SparkSession, root: str) -> DataFrame:
    return J.route_alerts_stream(spark, events_source(root), Fleet(spark, root).role_assignments)


DEBOUNCE_EDITS_SQL = """
WITH e AS (SELECT DISTINCT event_id, tenant_id, home_id, ts, payload FROM home_events
           WHERE kind = 'edit'),
m AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 500000 THEN 1 ELSE 0 END AS nb
      FROM e WINDOW w AS (PARTITION BY tenant_id, home_id ORDER BY ts, event_id)),
b AS (SELECT *, sum(nb) OVER (PARTITION BY tenant_id, home_id ORDER BY ts, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM m)
SELECT tenant_id, home_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_edits,
       arg_max({'v': event_id}, (ts, event_id)).v AS last_event_id,
       arg_max({'v': payload}, (ts, event_id)).v AS last_payload
FROM b GROUP BY tenant_id, home_id, burst
"""

ROUTE_ALERTS_SQL = """
SELECT DISTINCT a.event_id, a.tenant_id, a.home_id, a.ts, a.responsible_role, r.agent
FROM (SELECT DISTINCT event_id, tenant_id, home_id, ts, context, responsible_role
      FROM home_events WHERE kind = 'alert') a
LEFT JOIN (SELECT * FROM role_assignments WHERE agent IS NOT NULL) r
  ON r.tenant_id = a.tenant_id AND r.home_id = a.home_id AND r.role = a.responsible_role
 AND (r.context = a.context OR r.context = 'urn:home:' || a.home_id)
 AND (r.valid_from IS NULL OR r.valid_from <= a.ts) AND (r.valid_to IS NULL OR a.ts < r.valid_to)
"""
