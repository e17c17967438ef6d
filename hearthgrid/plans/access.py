"""Entitlement, ownership and role jobs over a fleet root: ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.operators import access as A
from hearthgrid.operators import homes as H
from hearthgrid.operators import roles as R
from hearthgrid.session import storage_root
from hearthgrid.sources.snapshots import write_snapshot
from hearthgrid.sources.tables import Fleet

_RANK = ("CASE {c} WHEN 'guest' THEN 0 WHEN 'welcome' THEN 1 WHEN 'standard' THEN 2 "
         "WHEN 'professional' THEN 3 ELSE 0 END")

RESOLVE_TIERS_SQL = """
SELECT user_id,
       CASE r WHEN 0 THEN 'guest' WHEN 1 THEN 'welcome' WHEN 2 THEN 'standard'
              ELSE 'professional' END AS tier,
       CAST(r AS INTEGER) AS rank
FROM (SELECT user_id,
             CASE WHEN auth_state = 'loading' THEN 0
                  ELSE coalesce(list_max(list_transform(groups, lambda g:
                         CASE g WHEN 'grp-welcome' THEN 1 WHEN 'grp-standard' THEN 2
                                WHEN 'grp-professional' THEN 3 ELSE 0 END)), 0) END AS r
      FROM users)
"""

CHECK_ACCESS_SQL = f"""
WITH t AS ({RESOLVE_TIERS_SQL})
SELECT t.user_id, c.capability_id, t.tier,
       t.rank >= {_RANK.format(c='c.min_tier')} AS allowed, c.min_tier AS required_tier
FROM t CROSS JOIN capabilities c
"""

LOOKUP_QUOTAS_SQL = f"""
WITH t AS ({RESOLVE_TIERS_SQL})
SELECT t.user_id, k.quota_key, t.tier, CAST(q.quota AS INTEGER) AS quota
FROM t CROSS JOIN (SELECT DISTINCT quota_key FROM tier_quotas) k
LEFT JOIN (SELECT DISTINCT tier, quota_key, quota FROM tier_quotas) q
  ON q.tier = t.tier AND q.quota_key = k.quota_key
"""

CHECK_GROUP_ACCESS_SQL = """
SELECT user_id, coalesce(list_contains(groups, 'grp-admins'), false) AS is_admin,
       coalesce(list_contains(groups, 'grp-modelers'), false) AS is_modeler
FROM users
"""

_OWNER_SUB = ("CASE WHEN strpos(agent, 'urn:agent:cognito:sub:') > 0 "
              "THEN substr(agent, 1, strpos(agent, 'urn:agent:cognito:sub:') - 1) "
              "|| substr(agent, strpos(agent, 'urn:agent:cognito:sub:') + 22) ELSE agent END")

OWNED_HOMES_SQL = f"""
SELECT DISTINCT agent, {_OWNER_SUB} AS owner_sub, tenant_id, home_id
FROM (SELECT source AS agent, tenant_id, home_id FROM links WHERE predicate = 'owns'
      UNION ALL
      SELECT agent, tenant_id, home_id FROM role_assignments
      WHERE role IN ('Owner', 'MaitreOuvrage') AND status = 'active' AND agent IS NOT NULL) p
WHERE EXISTS (SELECT 1 FROM homes h WHERE h.tenant_id = p.tenant_id AND h.home_id = p.home_id)
"""

DERIVE_ROLE_SHORTCUTS_SQL = """
SELECT DISTINCT tenant_id, home_id,
       CASE WHEN role = 'Installer' THEN context ELSE agent END AS source,
       CASE role WHEN 'Owner' THEN 'owns' WHEN 'Operator' THEN 'operates'
                 WHEN 'Maintainer' THEN 'maintains' ELSE 'installedBy' END AS predicate,
       CASE WHEN role = 'Installer' THEN agent ELSE context END AS target
FROM role_assignments
WHERE role IN ('Owner', 'Operator', 'Maintainer', 'Installer')
  AND agent IS NOT NULL AND context IS NOT NULL
"""

CHECK_REQUIRED_ROLES_SQL = """
SELECT h.tenant_id, h.home_id, r.missing_role, 'warning' AS severity
FROM (SELECT DISTINCT tenant_id, home_id FROM homes WHERE NOT coalesce(is_demo, false)) h
CROSS JOIN (VALUES ('Owner'), ('Operator')) AS r(missing_role)
WHERE NOT EXISTS (SELECT 1 FROM role_assignments a
                  WHERE a.tenant_id = h.tenant_id AND a.home_id = h.home_id
                    AND a.role = r.missing_role AND a.status = 'active'
                    AND a.agent IS NOT NULL)
"""

CHECK_ROLE_CARDINALITY_SQL = """
SELECT tenant_id, home_id, iri, count(DISTINCT agent) AS n_agent,
       count(DISTINCT role) AS n_role, count(DISTINCT context) AS n_context,
       'warning' AS severity
FROM role_assignments GROUP BY tenant_id, home_id, iri
HAVING count(DISTINCT agent) <> 1 OR count(DISTINCT role) <> 1 OR count(DISTINCT context) <> 1
"""

ROLES_AT_SQL = """
SELECT e.event_id, a.agent, a.role
FROM (SELECT DISTINCT event_id, tenant_id, home_id, context, ts
      FROM home_events WHERE kind = 'alert') e
LEFT JOIN role_assignments a
  ON a.tenant_id = e.tenant_id AND a.home_id = e.home_id AND a.context = e.context
 AND (a.valid_from IS NULL OR a.valid_from <= e.ts) AND (a.valid_to IS NULL OR e.ts < a.valid_to)
"""


def resolve_tiers(spark: SparkSession, root: str) -> DataFrame:
    return A.resolve_tiers(Fleet(spark, root).users).select("user_id", "tier", "rank")


def check_access(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return A.check_access(f.users, f.capabilities)


def lookup_constraints(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return A.lookup_constraints(f.users, f.capabilities)


def lookup_quotas(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return A.lookup_quotas(f.users, f.tier_quotas)


def check_group_access(spark: SparkSession, root: str) -> DataFrame:
    return A.check_group_access(Fleet(spark, root).users)


def quota_usage(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return A.quota_usage(f.homes, f.nodes, f.users, f.tier_quotas, f.capabilities)


def audit_view_entitlements(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return A.audit_view_entitlements(f.nodes, f.users, f.capabilities)


def owned_homes(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return R.owned_homes(f.links, f.role_assignments, f.homes)


def visible_homes(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return R.visible_homes(f.users, f.homes, R.owned_homes(f.links, f.role_assignments, f.homes))


def list_homes_for_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The dashboard listing for every user, built from manifests and
    ownership only and written partitioned by tenant."""
    out = out or f"{storage_root(spark)}/home_listing"
    f = Fleet(spark, root)
    manifests = H.build_manifests(f.homes).select(*HK, "is_demo")
    owned = R.owned_homes(f.links, f.role_assignments, manifests)
    listing = R.visible_homes(f.users, manifests, owned)
    bucketed = (listing.withColumn("tenant_bucket", tenant_bucket(F.col("tenant_id")))
                # Splits a bucket that a large tenant fills.
                .hint("rebalance", "tenant_bucket"))
    written = write_snapshot(bucketed, f"{out}/listing", partition_by=["tenant_bucket"])
    return spark.read.parquet(written).select("user_id", *HK, "badge")


# Tenant folders are hash buckets: one folder per tenant would mean
# millions of tiny folders on a large fleet.
TENANT_BUCKETS = 64


def tenant_bucket(tenant_id) -> F.Column:
    """Partition folder of a tenant; a reader filtering on one tenant
    computes the same bucket and prunes every other folder."""
    return F.pmod(F.xxhash64(tenant_id), F.lit(TENANT_BUCKETS)).cast("int")


def derive_role_shortcuts(spark: SparkSession, root: str) -> DataFrame:
    return R.derive_role_shortcuts(Fleet(spark, root).role_assignments)


def alert_facts(home_events: DataFrame) -> DataFrame:
    """Alert events, each event_id once."""
    return (home_events.filter(F.col("kind") == "alert")
            .select("event_id", *HK, "ts", "context", "responsible_role").distinct())


def roles_at(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return R.roles_at(alert_facts(f.home_events), f.role_assignments)


def check_required_roles(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return R.check_required_roles(f.homes, f.role_assignments)


def check_role_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return R.check_role_cardinality(Fleet(spark, root).role_assignments)


AUDIT_DESIGN_ACCESS_SQL = """
SELECT tenant_id, home_id, user_id, count(*) AS n_events, count(*) FILTER (kind = 'save') AS n_saves,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT ON (event_id) event_id, tenant_id, home_id, user_id, kind, ts
      FROM home_events WHERE kind IN ('edit', 'lock', 'save')) e
WHERE NOT EXISTS (
    FROM role_assignments r
    WHERE r.tenant_id = e.tenant_id AND r.home_id = e.home_id
      AND r.agent = 'urn:agent:cognito:sub:' || e.user_id
      AND (r.valid_from IS NULL OR r.valid_from <= e.ts) AND (r.valid_to IS NULL OR e.ts < r.valid_to))
  AND NOT EXISTS (
    FROM links l
    WHERE l.tenant_id = e.tenant_id AND l.home_id = e.home_id AND l.predicate = 'owns'
      AND l.source = 'urn:agent:cognito:sub:' || e.user_id)
GROUP BY tenant_id, home_id, user_id
"""


def audit_design_access(spark: SparkSession, root: str) -> DataFrame:
    """Who worked on the design of a home without owning it or holding a
    role on it at that time."""
    f = Fleet(spark, root)
    return R.uncovered_access(f.home_events, f.role_assignments, f.links)
