"""Compliance jobs over a fleet root: each takes ``(spark, root)``.

The SQL constants beside the jobs state the same results in plain SQL
over the fleet tables; the test suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid import HK, rules
from hearthgrid.operators import compliance as C
from hearthgrid.session import storage_root
from hearthgrid.sources.snapshots import write_snapshot
from hearthgrid.sources.tables import Fleet

_PROFILES = rules.sql_values([(n, c) for n, c, _ in rules.PROFILES], ["norm_id", "country"])
_CLOSURE = rules.sql_values(rules.norm_closure(), ["norm_id", "implied"])
_BOUNDS = rules.sql_values(rules.V2_BOUNDS,
                           ["norm_id", "circuit_type", "path", "bound_kind", "bound"])

ACTIVE_NORMS_SQL = f"""
SELECT DISTINCT h.tenant_id, h.home_id, r.implied AS norm_id
FROM homes h
JOIN {_PROFILES.replace('AS t(', 'AS p(')} ON upper(trim(h.country)) = p.country
JOIN {_CLOSURE.replace('AS t(', 'AS r(')} ON r.norm_id = p.norm_id
"""

GAP_REPORT_SQL = f"""
WITH act AS ({ACTIVE_NORMS_SQL}),
vals AS (
  SELECT c.tenant_id, c.home_id, c.node_id, b.norm_id, c.circuit_type, b.path,
         b.bound_kind, CAST(b.bound AS DECIMAL(18,6)) AS bound,
         CASE b.path WHEN 'maxPoints' THEN CAST(c.max_points AS DECIMAL(18,6))
                     WHEN 'ratedCurrent' THEN CAST(c.rated_current AS DECIMAL(18,6))
                     ELSE CAST(c.cross_section AS DECIMAL(18,6)) END AS val
  FROM circuits c
  JOIN {_BOUNDS.replace('AS t(', 'AS b(')} ON c.circuit_type = b.circuit_type
  JOIN act a ON a.tenant_id = c.tenant_id AND a.home_id = c.home_id AND a.norm_id = b.norm_id
)
SELECT tenant_id, home_id, node_id, norm_id, max(circuit_type) AS circuit_type, path,
       CAST(CASE WHEN bound_kind = 'max' THEN max(val) ELSE min(val) END AS DECIMAL(18,6)) AS actual,
       bound, bound_kind, 'error' AS severity
FROM vals
WHERE (bound_kind = 'max' AND val > bound) OR (bound_kind = 'min' AND val < bound)
GROUP BY tenant_id, home_id, node_id, norm_id, path, bound_kind, bound
"""


def active_norms(spark: SparkSession, root: str) -> DataFrame:
    """Norms that apply to each home of the fleet."""
    return C.active_norms(Fleet(spark, root).homes)


def gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Every circuit value outside the bounds of an active norm shape."""
    f = Fleet(spark, root)
    return C.gap_report(f.circuits, C.active_norms(f.homes, distinct=False))


def release_impact(spark: SparkSession, root: str, new: rules.RuleSet = rules.RULES_V2_1,
                   old: rules.RuleSet = rules.RULES_V2) -> DataFrame:
    """Violations the next rule release would add or clear."""
    f = Fleet(spark, root)
    return C.release_impact(f.circuits, C.active_norms(f.homes, distinct=False), old, new)


def apply_norm_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Circuits of draft homes completed from the active norms' defaults."""
    f = Fleet(spark, root)
    return C.apply_norm_defaults(f.circuits, f.homes, C.active_norms(f.homes, distinct=False))


def check_max_points(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.check_max_points(f.circuits, f.equipment, C.active_norms(f.homes, distinct=False))


def check_protection_sizing(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.check_protection_sizing(f.circuits, C.active_norms(f.homes, distinct=False))


def check_cross_section(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.check_cross_section(f.circuits, C.active_norms(f.homes, distinct=False))


def check_rcd(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.check_rcd(f.nodes, f.links, C.active_norms(f.homes, distinct=False))


def check_delivery_chain(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.check_delivery_chain(f.nodes, f.links, C.active_norms(f.homes, distinct=False))


def check_nesting(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.check_nesting(f.nodes, f.links)


def check_field_domains(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.check_field_domains(f.circuits, f.nodes, f.links)


def norm_coverage(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.norm_coverage(f.circuits, C.active_norms(f.homes, distinct=False))


def compliance_summary(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.compliance_summary(gap_report(spark, root), f.homes)


def affected_homes_estimate(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return C.affected_homes_estimate(gap_report(spark, root), f.homes)


def fleet_compliance_run(spark: SparkSession, root: str, out: str | None = None,
                         ruleset: rules.RuleSet = rules.RULES_V2) -> DataFrame:
    """Nightly run: violations and their summary written as new snapshots.

    The violations snapshot is committed first and the summary is
    computed from it, so both tables describe the same run. Readers see
    the latest committed run; earlier runs are never modified.
    """
    rules.check_rules_version(ruleset)
    out = out or f"{storage_root(spark)}/fleet_compliance"
    f = Fleet(spark, root)
    violations = C.gap_report(f.circuits, C.active_norms(f.homes, distinct=False), ruleset)
    written = spark.read.parquet(write_snapshot(violations.repartition(*HK), f"{out}/violations"))
    write_snapshot(C.compliance_summary(written, f.homes), f"{out}/summary")
    return written


def nfc15100_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Generic French rules and the delivery chain over all French homes,
    written as one violations table plus checked and skipped counts."""
    out = out or f"{storage_root(spark)}/nfc15100_audit"
    f = Fleet(spark, root)
    norms = C.active_norms(f.homes, distinct=False)
    french = C.homes_with_norm(norms, "nfc15100")
    points = C.check_max_points(f.circuits, f.equipment, norms).select(
        *HK, "node_id", F.lit("max_points").alias("rule_id"),
        F.col("points").cast("string").alias("actual"))
    prot = C.check_protection_sizing(f.circuits, norms).select(
        *HK, "node_id", F.lit("protection").alias("rule_id"),
        F.col("rated_current").cast("string").alias("actual"))
    section = C.check_cross_section(f.circuits, norms).select(
        *HK, "node_id", F.lit("cross_section").alias("rule_id"),
        F.col("section").cast("string").alias("actual"))
    chain = (C.check_delivery_chain(f.nodes, f.links, norms)
             .join(french, list(HK), "left_semi")
             .select(*HK, F.lit("realestate").alias("node_id"),
                     F.lit("delivery_chain").alias("rule_id"),
                     F.array_join("missing", ",").alias("actual")))
    violations = (points.unionByName(prot).unionByName(section).unionByName(chain)
                  .withColumn("severity", F.lit("error")).distinct())
    written = write_snapshot(violations.repartition(*HK), f"{out}/violations")
    checked = (f.circuits.join(french, list(HK), "left_semi")
               .select(*HK, "node_id",
                       (C.v1_point_limit(F.col("class"), F.col("circuit_type")).isNotNull()
                        | F.col("max_points").isNotNull()
                        | C.v1_allowed_amps(F.col("class"), F.col("circuit_type")).isNotNull()
                        | C.v1_min_section(F.col("class"), F.col("rated_current")).isNotNull())
                       .alias("is_checked"))
               .groupBy(*HK, "node_id").agg(F.max("is_checked").alias("is_checked"))
               .groupBy(*HK)
               .agg(F.count_if("is_checked").cast("bigint").alias("n_checked"),
                    F.count_if(~F.col("is_checked")).cast("bigint").alias("n_skipped")))
    write_snapshot(checked, f"{out}/circuit_counts")
    return spark.read.parquet(written)
