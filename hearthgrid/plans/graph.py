"""Graph jobs over a fleet root: ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid import rules
from hearthgrid.operators import compliance as C
from hearthgrid.operators import graph as G
from hearthgrid.sources.tables import Fleet

DEFAULT_VIEWS = ["electrical"]


def lineage_values_sql() -> str:
    """(class, ancestor, depth) rows for every class the vocabulary names."""
    names = sorted(set(rules.CLASS_PARENT) | set(rules.CLASS_PARENT.values()))
    rows = [(c, a, d) for c in names for a, d in rules.strict_ancestors(c)]
    return rules.sql_values(rows, ["class", "ancestor", "depth"])


INFER_TYPES_SQL = f"""
WITH t AS (SELECT tenant_id, home_id, node_id, class FROM nodes
           UNION ALL SELECT tenant_id, home_id, node_id, class FROM circuits),
anc AS (
  SELECT tenant_id, home_id, node_id, class, 0 AS depth FROM t
  UNION ALL
  SELECT t.tenant_id, t.home_id, t.node_id, l.ancestor, l.depth
  FROM t JOIN {lineage_values_sql().replace('AS t(', 'AS l(')} ON l.class = t.class
  UNION ALL
  SELECT tenant_id, home_id, node_id, 'Circuit', 1 FROM t
  WHERE starts_with(class, 'Circuit') AND class <> 'Circuit')
SELECT tenant_id, home_id, node_id, class, CAST(min(depth) AS INTEGER) AS depth
FROM anc GROUP BY tenant_id, home_id, node_id, class
"""

MATERIALIZE_INVERSES_SQL = """
SELECT tenant_id, home_id, source, target, predicate, max(kind) AS kind
FROM (SELECT tenant_id, home_id, source, target, predicate, kind FROM links
      UNION ALL
      SELECT tenant_id, home_id, target, source,
             CASE predicate WHEN 'locatedIn' THEN 'contains' ELSE 'locatedIn' END, kind
      FROM links WHERE predicate IN ('locatedIn', 'contains'))
GROUP BY tenant_id, home_id, source, target, predicate
"""

FILTER_VIEW_SQL = """
WITH kept AS (SELECT DISTINCT tenant_id, home_id, node_id FROM nodes
              WHERE design_view IN ('electrical'))
SELECT DISTINCT tenant_id, home_id, 'node' AS record, node_id AS id FROM kept
UNION
SELECT DISTINCT l.tenant_id, l.home_id, 'link', l.source || '>' || l.predicate || '>' || l.target
FROM links l
WHERE EXISTS (SELECT 1 FROM kept k WHERE k.tenant_id = l.tenant_id AND k.home_id = l.home_id
                                     AND k.node_id = l.source)
  AND EXISTS (SELECT 1 FROM kept k WHERE k.tenant_id = l.tenant_id AND k.home_id = l.home_id
                                     AND k.node_id = l.target)
"""

CLASS_USAGE_GRAPH_SQL = """
WITH cls AS (SELECT DISTINCT tenant_id, home_id, node_id, class FROM nodes),
l AS (SELECT DISTINCT tenant_id, home_id, source, target, predicate FROM links)
SELECT s.class AS source_class, l.predicate, t.class AS target_class,
       count(*) AS n_links, count(DISTINCT (l.tenant_id, l.home_id)) AS n_homes
FROM l
LEFT JOIN cls s ON s.tenant_id = l.tenant_id AND s.home_id = l.home_id AND s.node_id = l.source
LEFT JOIN cls t ON t.tenant_id = l.tenant_id AND t.home_id = l.home_id AND t.node_id = l.target
GROUP BY s.class, l.predicate, t.class
"""

INVENTORY_BY_VIEW_SQL = """
SELECT CAST(CASE design_view WHEN 'spatial' THEN 1 WHEN 'building' THEN 2
            WHEN 'electrical' THEN 3 WHEN 'lighting' THEN 4 WHEN 'hvac' THEN 5
            WHEN 'plumbing' THEN 6 WHEN 'network' THEN 7 WHEN 'automation' THEN 8
            WHEN 'equipment' THEN 9 END AS INTEGER) AS view_rank,
       design_view, class, count(*) AS n
FROM (SELECT DISTINCT design_view, class, tenant_id, home_id, node_id FROM nodes)
GROUP BY design_view, class
"""


def infer_types(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return G.infer_types(G.node_types(f.nodes, f.circuits))


def feeds_closure(spark: SparkSession, root: str) -> DataFrame:
    return G.feeds_closure(Fleet(spark, root).links)


def materialize_inverses(spark: SparkSession, root: str) -> DataFrame:
    return G.materialize_inverses(Fleet(spark, root).links)


def spatial_paths(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return G.spatial_paths(f.nodes, f.links)


def filter_view(spark: SparkSession, root: str, views: list[str] | None = None) -> DataFrame:
    f = Fleet(spark, root)
    return G.filter_view(f.nodes, f.links, views or DEFAULT_VIEWS)


def flatten_legacy_floors(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return G.flatten_legacy_floors(f.nodes, f.links)


def derive_zones(spark: SparkSession, root: str) -> DataFrame:
    return G.derive_zones(Fleet(spark, root).nodes)


def generate_shells(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return G.generate_shells(f.homes, C.active_norms(f.homes, distinct=False))


def class_usage_graph(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return G.class_usage_graph(f.nodes, f.links)


def inventory_by_view(spark: SparkSession, root: str) -> DataFrame:
    return G.inventory_by_view(Fleet(spark, root).nodes)


# Values the vocabulary declares on breaker classes: (class, key, value).
BREAKER_CLASS_VALUES = [
    ("RCD", "sensitivity", "30"),
]


def inherit_type_values(spark: SparkSession, root: str, key: str = "sensitivity") -> DataFrame:
    """Each node's value for a property: its own, else its nearest class's."""
    f = Fleet(spark, root)
    declared = spark.createDataFrame(BREAKER_CLASS_VALUES, "class string, key string, value string")
    return G.inherit_type_values(f.nodes, declared, key).filter(F.col("value").isNotNull())


