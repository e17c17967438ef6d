"""Jobs over the vocabulary: norms and releases kept as data, checked
against every stored design, and the modules that tenants publish.

The SQL constants state the same results over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid import rules
from hearthgrid.operators import modules
from hearthgrid.operators.releases import Release, vocabulary_graph, vocabulary_impact
from hearthgrid.operators.shapes import audit_shapes
from hearthgrid.session import storage_root
from hearthgrid.sources.snapshots import write_snapshot
from hearthgrid.sources.tables import Fleet

PLATFORM = "platform"
_PROPERTY = "predicate string, domain string, range string"

_SHAPES = rules.sql_values(
    [(n, c, k, next(iter(cond.values()), None), p, b, v) for n, c, k, cond, p, b, v in rules.SHAPES],
    ["norm_id", "country", "class", "circuit_type", "path", "bound_kind", "bound"])

AUDIT_AGAINST_NORM_SHAPES_SQL = f"""
WITH RECURSIVE tree AS (
  SELECT class, class AS ancestor FROM vocabulary WHERE tenant_id = 'platform'
  UNION
  SELECT t.class, v.superclass FROM tree t
  JOIN vocabulary v ON v.tenant_id = 'platform' AND v.class = t.ancestor AND v.superclass IS NOT NULL
), classes AS (
  SELECT tenant_id, home_id, node_id, class FROM nodes
  UNION SELECT tenant_id, home_id, node_id, class FROM circuits
  UNION SELECT tenant_id, home_id, node_id, class FROM equipment
), typed AS (
  SELECT tenant_id, home_id, node_id, class FROM classes
  UNION SELECT c.tenant_id, c.home_id, c.node_id, t.ancestor FROM classes c JOIN tree t USING (class)
), vals AS (
  SELECT tenant_id, home_id, node_id, unnest(map_keys(properties)) AS path,
         unnest(map_values(properties)) AS value FROM nodes
  UNION SELECT tenant_id, home_id, node_id, unnest(['maxPoints', 'crossSection', 'ratedCurrent', 'circuitType']),
         unnest([max_points::VARCHAR, cross_section::VARCHAR, rated_current::VARCHAR, circuit_type]) FROM circuits
  UNION SELECT tenant_id, home_id, node_id, 'powerRating', power_rating::VARCHAR FROM equipment
), judged AS (
  SELECT v.tenant_id, v.home_id, v.node_id, s.norm_id, s.path, s.bound_kind,
         s.bound::DECIMAL(18,6) AS bound,
         CASE WHEN regexp_full_match(v.value, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN v.value::DOUBLE END AS actual
  FROM {_SHAPES.replace('AS t(', 'AS s(')}
  JOIN vals v ON v.path = s.path AND v.value IS NOT NULL
  WHERE EXISTS (FROM typed t WHERE t.tenant_id = v.tenant_id AND t.home_id = v.home_id
                AND t.node_id = v.node_id AND t.class = s.class)
    AND EXISTS (FROM homes h WHERE h.tenant_id = v.tenant_id AND h.home_id = v.home_id
                AND upper(trim(h.country)) = s.country)
    AND (s.circuit_type IS NULL OR EXISTS (
         FROM vals c WHERE c.tenant_id = v.tenant_id AND c.home_id = v.home_id AND c.node_id = v.node_id
         AND c.path = 'circuitType' AND c.value = s.circuit_type))
)
SELECT tenant_id, home_id, node_id, norm_id, path, bound_kind, bound,
       CASE bound_kind WHEN 'max' THEN max(actual) ELSE min(actual) END AS actual
FROM judged
WHERE actual IS NULL OR (bound_kind = 'max' AND actual > bound) OR (bound_kind = 'min' AND actual < bound)
GROUP BY tenant_id, home_id, node_id, norm_id, path, bound_kind, bound
"""

VOCABULARY_RELEASE_IMPACT_SQL = f"""
WITH RECURSIVE terms AS (
  SELECT 'old' AS release, class, superclass FROM vocabulary WHERE tenant_id = 'platform'
  UNION
  SELECT 'new', class, superclass FROM vocabulary WHERE tenant_id = 'platform' AND module <> 'nfc15100'
), tree AS (
  SELECT release, class, class AS ancestor FROM terms
  UNION
  SELECT t.release, t.class, v.superclass FROM tree t
  JOIN terms v ON v.release = t.release AND v.class = t.ancestor AND v.superclass IS NOT NULL
), props AS (
  SELECT 'old' AS release, * FROM {rules.sql_values(rules.RELEASED_PROPERTIES, ['predicate', 'dom', 'ran'])}
  UNION ALL
  SELECT 'new', * FROM {rules.sql_values(rules.RELEASED_PROPERTIES + rules.ADDED_PROPERTIES,
                                         ['predicate', 'dom', 'ran'])}
), elements AS (
  SELECT tenant_id, home_id, node_id, class FROM nodes
  UNION SELECT tenant_id, home_id, node_id, class FROM circuits
), releases AS (SELECT unnest(['old', 'new']) AS release),
edges AS (SELECT DISTINCT tenant_id, home_id, source, target, predicate FROM links),
misfits AS (
  SELECT r.release, e.tenant_id, e.home_id, e.source, e.target, e.predicate, side.problem
  FROM releases r CROSS JOIN edges e
  JOIN props p ON p.release = r.release AND p.predicate = e.predicate
  CROSS JOIN (VALUES ('domain'), ('range')) AS side(problem)
  JOIN elements x ON x.tenant_id = e.tenant_id AND x.home_id = e.home_id
   AND x.node_id = CASE side.problem WHEN 'domain' THEN e.source ELSE e.target END
  LEFT JOIN tree t ON t.release = r.release AND t.class = x.class
   AND t.ancestor = CASE side.problem WHEN 'domain' THEN p.dom ELSE p.ran END
  WHERE CASE side.problem WHEN 'domain' THEN p.dom ELSE p.ran END IS NOT NULL
  GROUP BY ALL
  HAVING count(t.ancestor) = 0
     AND NOT coalesce(bool_or(x.class = CASE side.problem WHEN 'domain' THEN p.dom ELSE p.ran END), false)
), problems AS (
  SELECT r.release, e.tenant_id, e.home_id, e.node_id AS subject, NULL AS object, 'class' AS problem, e.class AS term
  FROM releases r CROSS JOIN elements e
  WHERE e.class IS NOT NULL AND NOT EXISTS (FROM terms t WHERE t.release = r.release AND t.class = e.class)
  UNION ALL
  SELECT r.release, e.tenant_id, e.home_id, e.source, e.target, 'property', e.predicate
  FROM releases r CROSS JOIN edges e
  WHERE NOT EXISTS (FROM props p WHERE p.release = r.release AND p.predicate = e.predicate)
  UNION ALL
  SELECT release, tenant_id, home_id, source, target, problem, predicate FROM misfits
)
SELECT tenant_id, home_id, subject, object, problem, term,
       CASE min(release) WHEN 'new' THEN 'added' ELSE 'cleared' END AS change
FROM problems WHERE term IS NOT NULL
GROUP BY tenant_id, home_id, subject, object, problem, term
HAVING count(DISTINCT release) = 1
"""

PUBLISH_VOCABULARY_GRAPH_SQL = f"""
WITH terms AS (
  SELECT DISTINCT 'class' AS kind, class AS term, superclass AS parent, NULL AS domain, NULL AS range, design_view
  FROM vocabulary WHERE tenant_id = 'platform'
  UNION ALL
  SELECT 'property', predicate, NULL, dom, ran,
         CASE WHEN predicate IN ('feeds', 'locatedIn') THEN 'electrical' END
  FROM {rules.sql_values(rules.RELEASED_PROPERTIES + rules.ADDED_PROPERTIES, ['predicate', 'dom', 'ran'])}
  UNION ALL
  SELECT 'value', 'CircuitType_' || v, 'CircuitType', NULL, NULL, NULL
  FROM {rules.sql_values([(t,) for t in rules.CIRCUIT_TYPES], ['v'])}
), uses AS (
  SELECT DISTINCT 'class' AS kind, class AS term, tenant_id, home_id, node_id, NULL AS other FROM nodes
  UNION ALL
  SELECT DISTINCT 'value', 'CircuitType_' || properties['circuitType'], tenant_id, home_id, node_id, NULL FROM nodes
  UNION ALL
  SELECT DISTINCT 'property', predicate, tenant_id, home_id, source, target FROM links
), counts AS (
  SELECT kind, term, count(*) AS n_uses, count(DISTINCT (tenant_id, home_id)) AS n_homes FROM uses GROUP BY ALL
)
SELECT t.kind, t.term, t.parent, t.domain, t.range, t.design_view,
       CASE WHEN t.kind <> 'class' THEN []::VARCHAR[]
            WHEN t.term IN ('Meter', 'Disconnect', 'Delivery') THEN ['nfc14100']
            WHEN t.term = 'Circuit' THEN ['din-vde-0100', 'nfc15100']
            WHEN t.term IN ('DistributionBoard', 'TechnicalSpace') THEN ['nfc15100']
            ELSE []::VARCHAR[] END AS governed_by_norms,
       coalesce(n_uses, 0) AS n_uses, coalesce(n_homes, 0) AS n_homes
FROM terms t LEFT JOIN counts c ON c.kind = t.kind AND c.term = t.term
"""


def platform_classes(fleet: Fleet) -> DataFrame:
    return fleet.vocabulary.where(F.col("tenant_id") == PLATFORM)


def audit_against_norm_shapes(spark: SparkSession, root: str, shapes: DataFrame | None = None,
                              out: str | None = None) -> DataFrame:
    """Which elements of which designs break a norm, for norms kept as rows
    (``operators.shapes.SHAPE``); written as a snapshot of the gap report."""
    f = Fleet(spark, root)
    gaps = audit_shapes(f.homes, f.nodes, [f.circuits, f.equipment],
                        rules.shapes_df(spark) if shapes is None else shapes, platform_classes(f))
    return spark.read.parquet(write_snapshot(gaps, out or f"{storage_root(spark)}/norm_shape_gaps"))


def vocabulary_release_impact(spark: SparkSession, root: str, old: Release | None = None,
                              new: Release | None = None) -> DataFrame:
    """What the next vocabulary release makes invalid in stored designs, and
    what it mends. By default it drops the French norm module's classes and
    adds two link predicates."""
    f = Fleet(spark, root)
    classes = platform_classes(f)
    old = old or Release(classes, spark.createDataFrame(rules.RELEASED_PROPERTIES, _PROPERTY))
    new = new or Release(classes.where(F.col("module") != "nfc15100"), spark.createDataFrame(
        rules.RELEASED_PROPERTIES + rules.ADDED_PROPERTIES, _PROPERTY))
    found = f.nodes.select("tenant_id", "home_id", "node_id", "class").unionByName(
        f.circuits.select("tenant_id", "home_id", "node_id", "class"))
    return vocabulary_impact(found, f.links, old, new)


def publish_vocabulary_graph(spark: SparkSession, root: str) -> DataFrame:
    """Every term of the vocabulary with its place in the graph, the norms
    that govern it and its use across the fleet."""
    f = Fleet(spark, root)
    layout = ("kind string, term string, parent string, domain string, range string, design_view string")
    fixed = spark.createDataFrame(
        [("property", p, None, dom, ran, rules.PROPERTY_VIEWS.get(p))
         for p, dom, ran in rules.RELEASED_PROPERTIES + rules.ADDED_PROPERTIES]
        + [("value", f"CircuitType_{t}", "CircuitType", None, None, None) for t in rules.CIRCUIT_TYPES], layout)
    nothing = F.lit(None).cast("string")
    terms = fixed.unionByName(platform_classes(f).select(
        F.lit("class").alias("kind"), F.col("class").alias("term"), F.col("superclass").alias("parent"),
        nothing.alias("domain"), nothing.alias("range"), "design_view").distinct())
    norms = F.create_map(*[x for c, n in rules.GOVERNING_NORMS.items()
                           for x in (F.lit(c), F.array(*map(F.lit, n)))])
    governed = F.coalesce(F.when(F.col("kind") == "class", F.try_element_at(norms, F.col("term"))),
                          F.array().cast("array<string>"))
    return vocabulary_graph(terms, f.nodes, f.links, "circuitType", "CircuitType_").select(
        "kind", "term", "parent", "domain", "range", "design_view", governed.alias("governed_by_norms"),
        "n_uses", "n_homes")


def publish_tenant_modules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes the component types of tenants' modules that keep the
    module rules, and quarantines other modules with the rules they break."""
    out = out or f"{storage_root(spark)}/tenant_modules"
    f = Fleet(spark, root)
    found = modules.publish_modules(f.vocabulary.where(F.col("tenant_id") != PLATFORM),
                                    platform_classes(f).where(F.col("module") == "core"))
    write_snapshot(found.broken, f"{out}/quarantine")
    classes = spark.read.parquet(write_snapshot(found.classes, f"{out}/classes"))
    write_snapshot(classes.where("published").drop("published"), f"{out}/published")
    return classes
