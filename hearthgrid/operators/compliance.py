"""Norm activation and circuit compliance checks.

Every check returns one row per offence. Bounds and limits come from
``hearthgrid.rules``; the fleet tables are only ever joined on the home
key, and every rule table is a small broadcast relation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid import HK, rules
from hearthgrid.functions import classes
from hearthgrid.functions.copies import drop_copies

DEC = "decimal(18,6)"


def _hk(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*HK, *cols)


def active_norms(homes: DataFrame, selections: DataFrame | None = None,
                 distinct: bool = True) -> DataFrame:
    """(HK, norm_id) for every norm that applies to a home.

    Norms come from the home's country, plus explicit ``selections``
    (tenant_id, home_id, norm_id), plus everything those require,
    followed transitively. With ``distinct=False`` repeats are kept, for
    callers that only test membership with a semi join.
    """
    spark = homes.sparkSession
    by_country = (homes.select(*HK, F.upper(F.trim("country")).alias("country"))
                  .join(F.broadcast(rules.profiles_df(spark)), "country")
                  .select(*HK, "norm_id"))
    seeds = by_country
    if selections is not None:
        seeds = seeds.unionByName(selections.select(*HK, "norm_id"))
    out = (seeds.join(F.broadcast(rules.norm_closure_df(spark)), "norm_id")
           .select(*HK, F.col("implied").alias("norm_id")))
    return out.distinct() if distinct else out


def homes_with_norm(norms: DataFrame, norm_id: str) -> DataFrame:
    """Home keys where ``norm_id`` is active."""
    return norms.filter(F.col("norm_id") == norm_id).select(*HK)


def _shape_values(circuits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Each circuit paired with every bound of its type, with the value the
    bound's path reads."""
    value = (F.when(F.col("path") == "maxPoints", F.col("max_points").cast(DEC))
             .when(F.col("path") == "ratedCurrent", F.col("rated_current").cast(DEC))
             .when(F.col("path") == "crossSection", F.col("cross_section").cast(DEC)))
    return (circuits.select(*HK, "node_id", "circuit_type", "max_points",
                            "rated_current", "cross_section")
            .join(F.broadcast(bounds), "circuit_type")
            .withColumn("actual", value))


def _breaks(bound_kind: Column, actual: Column, bound: Column) -> Column:
    return (((bound_kind == "max") & (actual > bound))
            | ((bound_kind == "min") & (actual < bound)))


def gap_report(circuits: DataFrame, norms: DataFrame,
               ruleset: rules.RuleSet = rules.RULES_V2) -> DataFrame:
    """Values outside the inclusive bounds of every active shape.

    A shape applies when its norm is active for the circuit's home and
    the circuit type equals its type. Null values and null types pass.
    Offending values are found first, so only the few breaking rows take
    part in the shuffle join against the active norms.
    """
    rules.check_rules_version(ruleset)
    spark = circuits.sparkSession
    offending = (_shape_values(circuits, rules.bounds_df(spark, ruleset))
                 .filter(_breaks(F.col("bound_kind"), F.col("actual"), F.col("bound"))))
    active = offending.join(norms.select(*HK, "norm_id"), [*HK, "norm_id"], "left_semi")
    # Repeated circuit rows are copies, so the type is part of the key;
    # this keeps every aggregate buffer fixed-width (hash aggregation).
    return (active.groupBy(*HK, "node_id", "norm_id", "path", "bound_kind", "bound",
                           "circuit_type")
            .agg(F.max("actual").alias("hi"), F.min("actual").alias("lo"))
            .withColumn("actual", F.when(F.col("bound_kind") == "max", F.col("hi"))
                        .otherwise(F.col("lo")))
            .select(*HK, "node_id", "norm_id", "circuit_type", "path",
                    F.col("actual").cast(DEC).alias("actual"),
                    F.col("bound").cast(DEC).alias("bound"), "bound_kind",
                    F.lit("error").alias("severity")))


def release_impact(circuits: DataFrame, norms: DataFrame, old: rules.RuleSet,
                   new: rules.RuleSet) -> DataFrame:
    """Violations only one of two rule releases reports.

    Both releases are evaluated in one pass over the circuits: their
    bounds are unioned with a release tag before the broadcast join.
    """
    rules.check_rules_version(old)
    rules.check_rules_version(new)
    spark = circuits.sparkSession
    bounds = (rules.bounds_df(spark, old).withColumn("release", F.lit("old"))
              .unionByName(rules.bounds_df(spark, new).withColumn("release", F.lit("new"))))
    offending = (_shape_values(circuits, bounds)
                 .filter(_breaks(F.col("bound_kind"), F.col("actual"), F.col("bound")))
                 .join(norms.select(*HK, "norm_id"), [*HK, "norm_id"], "left_semi"))
    keyed = (offending.groupBy(*HK, "node_id", "norm_id", "path")
             .agg(F.max((F.col("release") == "old").cast("int")).alias("in_old"),
                  F.max((F.col("release") == "new").cast("int")).alias("in_new")))
    return (keyed.filter(F.col("in_old") + F.col("in_new") == 1)
            .select(*HK, "node_id", "norm_id", "path",
                    F.when(F.col("in_new") == 1, "added").otherwise("cleared").alias("change")))


def apply_norm_defaults(circuits: DataFrame, homes: DataFrame, norms: DataFrame,
                        ruleset: rules.RuleSet = rules.RULES_V2) -> DataFrame:
    """Circuits of draft homes with missing rating, section and wiring filled
    from the highest-priority active norm's default for their type."""
    rules.check_rules_version(ruleset)
    spark = circuits.sparkSession
    drafts = homes.filter(F.col("creation_status") == "draft").select(*HK)
    best = (norms.join(F.broadcast(rules.defaults_df(spark, ruleset)), "norm_id")
            .groupBy(*HK, "circuit_type")
            .agg(F.min_by(F.struct("default_current", "default_section", "default_wiring"),
                          "priority").alias("d")))
    c = circuits.join(drafts, list(HK), "left_semi")
    return (c.join(best, [*HK, "circuit_type"], "left")
            .select(*HK, "node_id", "circuit_type",
                    F.coalesce(F.col("rated_current").cast(DEC), F.col("d.default_current"))
                    .alias("rated_current"),
                    F.coalesce(F.col("cross_section").cast(DEC), F.col("d.default_section"))
                    .alias("cross_section"),
                    F.coalesce(F.col("wiring"), F.col("d.default_wiring")).alias("wiring")))


# ---------------------------------------------------------------- rule set v1

def _dec_array(values) -> Column:
    return F.array(*[F.lit(str(v)).cast(DEC) for v in values])


def _lookup(mapping: dict, key: Column, value_fn) -> Column:
    entries = []
    for k, v in mapping.items():
        entries += [F.lit(k), value_fn(v)]
    return F.try_element_at(F.create_map(*entries), key)


def v1_point_limit(cls: Column, circuit_type: Column) -> Column:
    """Rule point limit of a circuit, or null when none applies."""
    by_class = _lookup(rules.V1_POINTS_BY_CLASS, cls, lambda v: F.lit(v))
    by_type = _lookup(rules.V1_POINTS_BY_TYPE, circuit_type, lambda v: F.lit(v))
    return (F.when(cls == rules.CIRCUIT_ROOT, by_type)
            .when(cls.isin(*rules.V1_POINTS_UNLIMITED), F.lit(None))
            .when(by_class.isNotNull(), by_class)
            .when(cls.startswith(rules.CIRCUIT_ROOT), F.lit(rules.V1_POINTS_DEDICATED))
            .cast("int"))


def v1_allowed_amps(cls: Column, circuit_type: Column) -> Column:
    """Allowed breaker ratings, or null when the circuit is unchecked."""
    by_class = _lookup(rules.V1_AMPS_BY_CLASS, cls, _dec_array)
    by_type = _lookup(rules.V1_AMPS_BY_TYPE, circuit_type, _dec_array)
    return F.when(cls == rules.CIRCUIT_ROOT, by_type).otherwise(by_class)


def v1_min_section(cls: Column, rated_current: Column) -> Column:
    """Minimum wire section, or null when unchecked."""
    by_class = _lookup(rules.V1_SECTION_BY_CLASS, cls, lambda v: F.lit(v).cast(DEC))
    amps_key = rated_current.cast(DEC).cast("string")
    by_amps = _lookup({f"{float(k):.6f}": v for k, v in rules.V1_SECTION_BY_AMPS.items()},
                      amps_key, lambda v: F.lit(v).cast(DEC))
    return F.when(cls == rules.CIRCUIT_ROOT, by_amps).otherwise(by_class)


def wiring_section(wiring: Column) -> Column:
    """Conductor section read from wiring text such as ``3G2.5``,
    ``NYM 3x1.5`` or ``3G2,5``; null when it cannot be read."""
    text = F.upper(F.trim(wiring))
    number = F.regexp_extract(text, r"[0-9]+\s*[GX]\s*([0-9]+(?:[.,][0-9]+)?)", 1)
    return F.nullif(F.regexp_replace(number, ",", "."), F.lit("")).try_cast(DEC)


def _french(circuits: DataFrame, norms: DataFrame) -> DataFrame:
    return circuits.join(homes_with_norm(norms, "nfc15100"), list(HK), "left_semi")


def equipment_points(equipment: DataFrame) -> DataFrame:
    """(HK, circuit_id, points): distinct equipment per circuit."""
    return (equipment.filter(F.col("circuit_id").isNotNull())
            .select(*HK, "circuit_id", "node_id").distinct()
            .groupBy(*HK, "circuit_id").agg(F.count("*").alias("points")))


def check_max_points(circuits: DataFrame, equipment: DataFrame, norms: DataFrame) -> DataFrame:
    """French circuits with more equipment than the lower of the declared
    and rule point limits."""
    limited = (_french(circuits, norms)
               .select(*HK, "node_id",
                       F.least(F.col("max_points"),
                               v1_point_limit(F.col("class"), F.col("circuit_type")))
                       .alias("point_limit"))
               .filter(F.col("point_limit").isNotNull())
               .groupBy(*HK, "node_id").agg(F.min("point_limit").alias("point_limit")))
    pts = equipment_points(equipment).withColumnRenamed("circuit_id", "node_id")
    return (limited.join(pts, [*HK, "node_id"])
            .filter(F.col("points") > F.col("point_limit"))
            .select(*HK, "node_id", F.col("points").cast("bigint"),
                    F.col("point_limit").cast("int"), F.lit("error").alias("severity")))


def check_protection_sizing(circuits: DataFrame, norms: DataFrame) -> DataFrame:
    """French circuits whose breaker rating is not allowed for their type
    or subclass. Null ratings pass."""
    allowed = v1_allowed_amps(F.col("class"), F.col("circuit_type"))
    rc = F.col("rated_current").cast(DEC)
    return (_french(circuits, norms)
            .filter(rc.isNotNull() & allowed.isNotNull() & ~F.array_contains(allowed, rc))
            .select(*HK, "node_id", "class", rc.alias("rated_current"),
                    F.lit("error").alias("severity"))
            .distinct())


def check_cross_section(circuits: DataFrame, norms: DataFrame) -> DataFrame:
    """French circuits whose wire is thinner than their rating or subclass
    requires; circuits with no known section are skipped."""
    section = F.coalesce(F.col("cross_section").cast(DEC), wiring_section(F.col("wiring")))
    minimum = v1_min_section(F.col("class"), F.col("rated_current"))
    return (_french(circuits, norms)
            .select(*HK, "node_id", section.alias("section"), minimum.alias("min_section"))
            .filter(F.col("section") < F.col("min_section"))
            .select(*HK, "node_id", "section", "min_section", F.lit("error").alias("severity"))
            .distinct())


def check_rcd(nodes: DataFrame, links: DataFrame, norms: DataFrame) -> DataFrame:
    """Boards of French homes with no 30 mA residual-current device
    located in them."""
    boards = (nodes.filter(F.col("class") == "DistributionBoard")
              .join(homes_with_norm(norms, "nfc15100"), list(HK), "left_semi")
              .select(*HK, "node_id").distinct())
    rcds = (nodes.filter((F.col("class") == "RCD")
                         & (F.try_element_at("properties", F.lit("sensitivity")) == "30"))
            .select(*HK, F.col("node_id").alias("source")))
    protected = (links.filter(F.col("predicate") == "locatedIn")
                 .select(*HK, "source", F.col("target").alias("node_id"))
                 .join(rcds, [*HK, "source"], "left_semi")
                 .select(*HK, "node_id"))
    return (boards.join(protected, [*HK, "node_id"], "left_anti")
            .withColumn("severity", F.lit("error")))


CHAIN_LINKS = [f"{a}>{b}" for a, b in zip(rules.DELIVERY_CHAIN, rules.DELIVERY_CHAIN[1:])]


def check_delivery_chain(nodes: DataFrame, links: DataFrame, norms: DataFrame,
                         norm_id: str = "nfc14100") -> DataFrame:
    """Homes under the supply norm missing a chain element or one of the
    direct feeds links between them. Homes come from the active norms, so
    homes without any nodes are reported too."""
    homes = homes_with_norm(norms, norm_id).distinct()
    chain_nodes = (nodes.filter(F.col("class").isin(*rules.DELIVERY_CHAIN))
                   .select(*HK, "node_id", "class"))
    src = chain_nodes.select(*HK, F.col("node_id").alias("source"),
                             F.col("class").alias("source_class"))
    dst = chain_nodes.select(*HK, F.col("node_id").alias("target"),
                             F.col("class").alias("target_class"))
    typed_links = (links.filter(F.col("predicate") == "feeds").select(*HK, "source", "target")
                   .join(src, [*HK, "source"]).join(dst, [*HK, "target"])
                   .select(*HK, F.concat_ws(">", "source_class", "target_class").alias("element"))
                   .filter(F.col("element").isin(*CHAIN_LINKS)))
    present = chain_nodes.select(*HK, F.col("class").alias("element")).unionByName(typed_links)
    elements = sorted(rules.DELIVERY_CHAIN + CHAIN_LINKS)
    flags = present.groupBy(*HK).agg(
        *[F.max((F.col("element") == e).cast("int")).alias(f"has_{i}")
          for i, e in enumerate(elements)])
    missing = F.filter(F.array(*[
        F.when(F.coalesce(F.col(f"has_{i}"), F.lit(0)) == 0, F.lit(e))
        for i, e in enumerate(elements)]), lambda x: x.isNotNull())
    return (homes.join(flags, list(HK), "left")
            .select(*HK, missing.alias("missing"))
            .filter(F.size("missing") > 0)
            .withColumn("severity", F.lit("error")))


def parent_links(links: DataFrame) -> DataFrame:
    """(HK, node_id, parent_id): locatedIn targets, and hasCircuit or
    hasProtection sources."""
    located = (links.filter(F.col("predicate") == "locatedIn")
               .select(*HK, F.col("source").alias("node_id"), F.col("target").alias("parent_id")))
    owned = (links.filter(F.col("predicate").isin("hasCircuit", "hasProtection"))
             .select(*HK, F.col("target").alias("node_id"), F.col("source").alias("parent_id")))
    return drop_copies(located.unionByName(owned), *HK, "node_id")


def check_nesting(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes whose parent class breaks the allowed-parent rules, or that
    have no parent at all. The most specific ruled class decides."""
    typed = drop_copies(_hk(nodes, "node_id", "class"), *HK, "node_id")
    allowed = classes.nesting_rule(F.col("class"))
    parents = typed.select(*HK, F.col("node_id").alias("parent_id"),
                           F.col("class").alias("parent_class"))
    with_parent = (typed.filter(allowed.isNotNull())
                   .join(parent_links(links), [*HK, "node_id"], "left")
                   .join(parents, [*HK, "parent_id"], "left"))
    offends = (F.col("parent_id").isNull() | F.col("parent_class").isNull()
               | ~F.arrays_overlap(classes.class_set(F.col("parent_class")), allowed))
    # Nodes, parents and links between them come once each, so do the offences.
    return (with_parent.filter(offends)
            .select(*HK, "node_id", "class", "parent_id", "parent_class",
                    F.lit("warning").alias("severity")))


DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def check_field_domains(circuits: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Circuit types outside the vocabulary, phases outside 1-3, space
    surfaces that are not non-negative decimals, and circuits with more
    than one breaker."""
    ctype = (circuits.filter(F.col("circuit_type").isNotNull()
                             & ~F.col("circuit_type").isin(*rules.CIRCUIT_TYPES))
             .select(*HK, "node_id", F.lit("circuit_type").alias("field"),
                     F.col("circuit_type").alias("value")))
    phase = (circuits.filter(F.col("phase").isNotNull() & ~F.col("phase").between(1, 3))
             .select(*HK, "node_id", F.lit("phase").alias("field"),
                     F.col("phase").cast("string").alias("value")))
    surface = F.try_element_at("properties", F.lit("surface"))
    bad_surface = ~surface.rlike(DECIMAL_TEXT) | (surface.try_cast("decimal(38,10)") < 0)
    surf = (nodes.filter((F.col("class") == "Space") & surface.isNotNull() & bad_surface)
            .select(*HK, "node_id", F.lit("surface").alias("field"), surface.alias("value")))
    prot = (links.filter(F.col("predicate") == "hasProtection")
            .groupBy(*HK, F.col("source").alias("node_id"))
            .agg(F.count_distinct("target").alias("n"))
            .filter(F.col("n") > 1)
            .select(*HK, "node_id", F.lit("protection").alias("field"),
                    F.col("n").cast("string").alias("value")))
    return (ctype.unionByName(phase).unionByName(surf).unionByName(prot)
            .distinct().withColumn("severity", F.lit("warning")))


def shape_norms_by_type(ruleset: rules.RuleSet = rules.RULES_V2) -> dict[str, list[str]]:
    out: dict[str, set] = {}
    for norm, ctype, *_ in ruleset.bounds:
        out.setdefault(ctype, set()).add(norm)
    return {k: sorted(v) for k, v in out.items()}


def norm_coverage(circuits: DataFrame, norms: DataFrame,
                  ruleset: rules.RuleSet = rules.RULES_V2) -> DataFrame:
    """Per circuit type: the norms with shapes for it, and how many
    circuits an active shape checks versus none covers."""
    spark = circuits.sparkSession
    by_type = shape_norms_by_type(ruleset)
    pairs = [(n, t) for t, ns in by_type.items() for n in ns]
    shape_types = spark.createDataFrame(pairs, "norm_id string, circuit_type string")
    covered = (norms.join(F.broadcast(shape_types), "norm_id")
               .select(*HK, "circuit_type").distinct()
               .withColumn("checked", F.lit(1)))
    distinct_circuits = circuits.select(*HK, "node_id", "circuit_type").distinct()
    type_norms = F.create_map(*[x for t, ns in by_type.items()
                                for x in (F.lit(t), F.array(*[F.lit(n) for n in ns]))])
    return (distinct_circuits.join(covered, [*HK, "circuit_type"], "left")
            .groupBy("circuit_type")
            .agg(F.count("*").alias("n_circuits"), F.count("checked").alias("n_checked"))
            .select("circuit_type",
                    F.coalesce(F.try_element_at(type_norms, F.col("circuit_type")),
                               F.array().cast("array<string>")).alias("norms"),
                    F.col("n_circuits").cast("bigint"), F.col("n_checked").cast("bigint"),
                    (F.col("n_circuits") - F.col("n_checked")).cast("bigint").alias("n_unchecked")))


def home_countries(homes: DataFrame) -> DataFrame:
    """(HK, country) with the country upper-cased and trimmed, one per home."""
    return homes.groupBy(*HK).agg(F.max(F.upper(F.trim("country"))).alias("country"))


def compliance_summary(violations: DataFrame, homes: DataFrame) -> DataFrame:
    """Violations and affected homes over every subset of country, norm and
    severity; ``grouping_id`` tells a real null from a subtotal."""
    v = violations.join(home_countries(homes), list(HK), "left")
    return (v.cube("country", "norm_id", "severity")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.count("*").cast("bigint").alias("n_violations"),
                 F.count_distinct("tenant_id", "home_id").cast("bigint").alias("n_homes"))
            .select("country", "norm_id", "severity", "grouping_id", "n_violations", "n_homes"))


def affected_homes_estimate(violations: DataFrame, homes: DataFrame,
                            lg_config_k: int = 14) -> DataFrame:
    """Per country and norm: exact violation count and a mergeable HLL
    sketch estimate of distinct homes (relative standard error about
    0.8% at the default size; sketches of small groups are exact lists)."""
    v = violations.join(home_countries(homes), list(HK), "left")
    key = F.concat_ws("\u0001", "tenant_id", "home_id")
    return (v.groupBy("country", "norm_id")
            .agg(F.count("*").cast("bigint").alias("n_violations"),
                 F.hll_sketch_agg(key, lg_config_k).alias("sketch"))
            .select("country", "norm_id", "n_violations",
                    F.hll_sketch_estimate("sketch").cast("bigint").alias("n_homes_est")))
