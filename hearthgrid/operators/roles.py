"""Stakeholders: ownership, dashboards, role links and role intervals.

Role validity is a half-open interval ``[valid_from, valid_to)`` with
null bounds open. Interval lookups join on the home key and context
first, so the range condition is only a residual filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.functions.intervals import in_bins
from hearthgrid.operators.access import resolve_tiers
from hearthgrid.operators.homes import COGNITO_PREFIX, HOME_IRI_PREFIX, owner_sub

OWNING_ROLES = ["Owner", "MaitreOuvrage"]
REQUIRED_ROLES = ["Owner", "Operator"]
# Role to the link it implies, and whether the link points from the asset.
ROLE_LINKS = [("Owner", "owns", False), ("Operator", "operates", False),
              ("Maintainer", "maintains", False), ("Installer", "installedBy", True)]


def owned_homes(links: DataFrame, role_assignments: DataFrame, homes: DataFrame) -> DataFrame:
    """(agent, owner_sub, HK): direct ``owns`` links and active owning
    assignments, for homes that exist; validity dates are not consulted."""
    direct = (links.filter(F.col("predicate") == "owns")
              .select(F.col("source").alias("agent"), *HK))
    assigned = (role_assignments
                .filter(F.col("role").isin(*OWNING_ROLES) & (F.col("status") == "active")
                        & F.col("agent").isNotNull())
                .select("agent", *HK))
    return (direct.unionByName(assigned)
            .join(homes.select(*HK), list(HK), "left_semi")
            .distinct()
            .select("agent", owner_sub(F.col("agent")).alias("owner_sub"), *HK))


def visible_homes(users: DataFrame, homes: DataFrame, owned: DataFrame) -> DataFrame:
    """(user_id, HK, badge) for every home a user's dashboard lists.

    Guests see demo homes only; welcome users their own homes as local,
    paid tiers as cloud. Demo homes are added when the user asked for
    them, when the choice is unset and they own nothing, and always for
    guests and for welcome users owning nothing. The demo set is platform
    content of a handful of homes, so it is inlined as one scalar value
    and expanded per user rather than joined as a product.
    """
    demo = F.coalesce(F.col("is_demo"), F.lit(False))
    u = resolve_tiers(users).select("user_id", "tier", "show_demo")
    own = (owned.join(homes.filter(~demo).select(*HK), list(HK), "left_semi")
           .select(F.col("owner_sub").alias("user_id"), *HK).distinct()
           .join(u.filter(F.col("tier") != "guest"), "user_id")
           .select("user_id", *HK,
                   F.when(F.col("tier") == "welcome", "local").otherwise("cloud").alias("badge")))
    owners = own.select("user_id").distinct().withColumn("owns_any", F.lit(True))
    wants_demo = (u.join(owners, "user_id", "left")
                  .withColumn("owns_any", F.coalesce(F.col("owns_any"), F.lit(False)))
                  .filter(F.coalesce(F.col("show_demo"), F.lit(False))
                          | (F.col("show_demo").isNull() & ~F.col("owns_any"))
                          | (F.col("tier") == "guest")
                          | ((F.col("tier") == "welcome") & ~F.col("owns_any"))))
    demo_set = (homes.filter(demo).select(*HK).distinct()
                .select(F.sort_array(F.collect_list(F.struct(*HK))).alias("d")).scalar())
    demos = wants_demo.select("user_id", F.inline(demo_set)).withColumn("badge", F.lit("demo"))
    return own.unionByName(demos.select("user_id", *HK, "badge")).distinct()


def derive_role_shortcuts(role_assignments: DataFrame) -> DataFrame:
    """owns, operates, maintains (agent to context) and installedBy
    (context to agent) links from role assignments."""
    spark = role_assignments.sparkSession
    role_map = spark.createDataFrame(ROLE_LINKS, "role string, predicate string, reverse boolean")
    ra = role_assignments.filter(F.col("agent").isNotNull() & F.col("context").isNotNull())
    return (ra.join(F.broadcast(role_map), "role")
            .select(*HK,
                    F.when(F.col("reverse"), F.col("context")).otherwise(F.col("agent"))
                    .alias("source"),
                    "predicate",
                    F.when(F.col("reverse"), F.col("agent")).otherwise(F.col("context"))
                    .alias("target"))
            .distinct())


def within(ts: Column, start: Column, end: Column) -> Column:
    """``start <= ts < end`` with null bounds open."""
    return (start.isNull() | (start <= ts)) & (end.isNull() | (ts < end))


def roles_at(facts: DataFrame, role_assignments: DataFrame) -> DataFrame:
    """(event_id, agent, role) of assignments on the fact's context valid at
    its time; a fact with none keeps one row with null agent and role."""
    ra = role_assignments.select(*[F.col(c).alias(f"ra_{c}") for c in (*HK, "context")],
                                 F.col("agent").alias("ra_agent"),
                                 F.col("role").alias("ra_role"), "valid_from", "valid_to")
    f, ra = in_bins(facts.select("event_id", *HK, "context", "ts"), ra, "ts", "valid_from", "valid_to")
    cond = ([f[c] == ra[f"ra_{c}"] for c in (*HK, "context")] + [f["_bin"] == ra["_bin"]]
            + [within(f.ts, ra.valid_from, ra.valid_to)])
    return (f.join(ra, cond, "left")
            .select("event_id", F.col("ra_agent").alias("agent"),
                    F.col("ra_role").alias("role")))


def uncovered_access(events: DataFrame, role_assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Who edited, locked or saved a home's design without a role on the
    home at that time and without an ``owns`` link to it: HK, user_id,
    n_events, n_saves, first_ts and last_ts of these events.

    Any role, context and status covers; null bounds are open. An event
    delivered repeatedly counts once. Nothing covers an event without a user.
    """
    agent = F.concat(F.lit(COGNITO_PREFIX), F.col("user_id"))
    acts = (events.where(F.col("kind").isin("edit", "lock", "save"))
            .select("event_id", *HK, "user_id", "kind", "ts").dropDuplicates(["event_id"])
            .withColumn("agent", agent))
    owners = links.where(F.col("predicate") == "owns").select(*HK, F.col("source").alias("agent"))
    held = role_assignments.where(F.col("agent").isNotNull()).select(
        *HK, "agent", "valid_from", "valid_to").distinct()
    a, h = in_bins(acts.join(owners, [*HK, "agent"], "left_anti"), held, "ts", "valid_from", "valid_to")
    same = [a[c] == h[c] for c in (*HK, "agent", "_bin")]
    return (a.join(h, same + [within(a.ts, h.valid_from, h.valid_to)], "left_anti")
            .groupBy(*HK, "user_id")
            .agg(F.count("*").alias("n_events"), F.count_if(F.col("kind") == "save").alias("n_saves"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def check_required_roles(homes: DataFrame, role_assignments: DataFrame) -> DataFrame:
    """(HK, missing_role) for non-demo homes without an active Owner or
    Operator that names an agent."""
    need = (homes.filter(~F.coalesce(F.col("is_demo"), F.lit(False))).select(*HK).distinct()
            .select(*HK, F.explode(F.array(*[F.lit(r) for r in REQUIRED_ROLES]))
                    .alias("missing_role")))
    have = (role_assignments.filter((F.col("status") == "active") & F.col("agent").isNotNull())
            .select(*HK, F.col("role").alias("missing_role")))
    return (need.join(have, [*HK, "missing_role"], "left_anti")
            .withColumn("severity", F.lit("warning")))


def check_role_cardinality(role_assignments: DataFrame) -> DataFrame:
    """Assignments without exactly one agent, role and context."""
    return (role_assignments.groupBy(*HK, "iri")
            .agg(F.count_distinct("agent").alias("n_agent"),
                 F.count_distinct("role").alias("n_role"),
                 F.count_distinct("context").alias("n_context"))
            .filter((F.col("n_agent") != 1) | (F.col("n_role") != 1) | (F.col("n_context") != 1))
            .select(*HK, "iri", *[F.col(c).cast("bigint") for c in ("n_agent", "n_role",
                                                                     "n_context")],
                    F.lit("warning").alias("severity")))


def route_alerts(alerts: DataFrame, role_assignments: DataFrame) -> DataFrame:
    """Each alert with every distinct agent holding its responsible role on
    its context (or on the whole home) at its time; unrouted alerts keep
    one row with a null agent."""
    ra = (role_assignments.filter(F.col("agent").isNotNull())
          .select(*[F.col(c).alias(f"ra_{c}") for c in HK], F.col("context").alias("ra_context"),
                  F.col("role").alias("ra_role"), F.col("agent").alias("ra_agent"),
                  "valid_from", "valid_to"))
    a = alerts.select("event_id", *HK, "ts", "context", "responsible_role")
    home_iri = F.concat(F.lit(HOME_IRI_PREFIX), a.home_id)
    cond = ([a[c] == ra[f"ra_{c}"] for c in HK] + [a.responsible_role == ra.ra_role]
            + [(ra.ra_context == a.context) | (ra.ra_context == home_iri)]
            + [within(a.ts, ra.valid_from, ra.valid_to)])
    return (a.join(ra, cond, "left")
            .select("event_id", *HK, "ts", "responsible_role",
                    F.col("ra_agent").alias("agent"))
            .distinct())

