"""Plan tiers, capabilities and quotas.

Tier resolution is a per-row array expression (no shuffle). Capability
and quota tables are tiny; they are expanded once per tier (four tiers)
and joined to users on the tier, so every user meets only the rows of
their own tier through a hash join rather than a product of tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid import HK, rules

GUEST = rules.TIERS[0]
CLOUD_SAVE = "platform.cloud_save"


def tier_rank(tier: Column) -> Column:
    """Rank of a tier name; an unknown or null tier ranks as guest."""
    ranks = F.create_map(*[x for i, t in enumerate(rules.TIERS) for x in (F.lit(t), F.lit(i))])
    return F.coalesce(F.try_element_at(ranks, tier), F.lit(0))


def tier_name(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(t) for t in rules.TIERS]), rank + 1)


def resolve_tiers(users: DataFrame) -> DataFrame:
    """Adds ``tier`` and ``rank``: the highest tier among the user's groups;
    guest with no tier group or while sign-in is loading."""
    group_rank = F.create_map(*[x for t, g in rules.TIER_GROUPS.items()
                                for x in (F.lit(g), F.lit(rules.TIERS.index(t)))])
    best = F.array_max(F.transform(F.coalesce(F.col("groups"), F.array().cast("array<string>")),
                                   lambda g: F.coalesce(F.try_element_at(group_rank, g),
                                                        F.lit(0))))
    rank = F.when(F.col("auth_state") == "loading", F.lit(0)).otherwise(F.coalesce(best, F.lit(0)))
    return (users.withColumn("rank", rank.cast("int"))
            .withColumn("tier", tier_name(F.col("rank"))))


def owner_tiers(users: DataFrame) -> DataFrame:
    """(tenant_id, tier, rank) for tenants that have a user account."""
    return resolve_tiers(users).select(F.col("user_id").alias("tenant_id"), "tier", "rank")


def _per_tier(df: DataFrame) -> DataFrame:
    """Each row once per tier, with that tier's name and rank."""
    tiers = F.array(*[F.struct(F.lit(t).alias("tier"), F.lit(i).alias("rank"))
                      for i, t in enumerate(rules.TIERS)])
    return df.select("*", F.inline(tiers))


def capability_matrix(capabilities: DataFrame) -> DataFrame:
    """(tier, capability_id, min_tier, allowed, tier_constraint) for every
    tier: access inherits upward, constraints are for the exact tier only."""
    return _per_tier(capabilities).select(
        "tier", "capability_id", "min_tier",
        (F.col("rank") >= tier_rank(F.col("min_tier"))).alias("allowed"),
        F.try_element_at("constraints", F.col("tier")).alias("tier_constraint"))


def check_access(users: DataFrame, capabilities: DataFrame) -> DataFrame:
    """One row per user and capability: allowed and the required tier."""
    m = capability_matrix(capabilities)
    return (resolve_tiers(users).select("user_id", "tier")
            .join(m, "tier")
            .select("user_id", "capability_id", "tier", "allowed",
                    F.col("min_tier").alias("required_tier")))


def lookup_constraints(users: DataFrame, capabilities: DataFrame) -> DataFrame:
    """One row per user and capability: the constraint for the exact tier."""
    m = capability_matrix(capabilities)
    return (resolve_tiers(users).select("user_id", "tier")
            .join(m, "tier")
            .select("user_id", "capability_id", "tier", "tier_constraint"))


def quota_matrix(tier_quotas: DataFrame) -> DataFrame:
    """(tier, quota_key, quota) for every tier and every known key; null when
    the tier has no row for the key."""
    keys = tier_quotas.select("quota_key").distinct()
    q = tier_quotas.select("tier", "quota_key", "quota").distinct()
    return (_per_tier(keys).select("tier", "quota_key")
            .join(q, ["tier", "quota_key"], "left"))


def lookup_quotas(users: DataFrame, tier_quotas: DataFrame) -> DataFrame:
    """One row per user and quota key with the quota of the user's tier."""
    return (resolve_tiers(users).select("user_id", "tier")
            .join(quota_matrix(tier_quotas), "tier")
            .select("user_id", "quota_key", "tier", F.col("quota").cast("int")))


def check_group_access(users: DataFrame) -> DataFrame:
    """Functional rights from groups, independent of tier."""
    def has(g):
        return F.coalesce(F.array_contains("groups", g), F.lit(False))
    return users.select("user_id", has(rules.ADMIN_GROUP).alias("is_admin"),
                        has(rules.MODELER_GROUP).alias("is_modeler"))


def tenant_tiers(tenants: DataFrame, users: DataFrame) -> DataFrame:
    """Adds the owner's ``tier`` and ``rank`` to rows keyed by tenant_id;
    tenants without an account are guests."""
    return (tenants.join(owner_tiers(users), "tenant_id", "left")
            .withColumn("tier", F.coalesce(F.col("tier"), F.lit(GUEST)))
            .withColumn("rank", F.coalesce(F.col("rank"), F.lit(0))))


def quota_usage(homes: DataFrame, nodes: DataFrame, users: DataFrame,
                tier_quotas: DataFrame, capabilities: DataFrame) -> DataFrame:
    """Homes per owner, and spaces and circuits per home, against the
    owner's tier quota, with ``over`` and ``can_add``."""
    per_tenant = (homes.filter(~F.coalesce(F.col("is_demo"), F.lit(False)))
                  .groupBy("tenant_id")
                  .agg(F.count_distinct(F.when(F.col("creation_status") != "archived",
                                               F.col("home_id"))).alias("used"))
                  .select("tenant_id", F.lit(None).cast("string").alias("home_id"),
                          F.lit("maxHomesCloud").alias("quota_key"), "used"))
    counted = (nodes.filter(F.col("class").isin("Space", "Circuit"))
               .select(*HK, "node_id", "class").distinct()
               .groupBy(*HK)
               .agg(F.count_if(F.col("class") == "Space").alias("spaces"),
                    F.count_if(F.col("class") == "Circuit").alias("circuits")))
    per_home = (homes.select(*HK).distinct().join(counted, list(HK), "left")
                .select(*HK, F.inline(F.array(
                    F.struct(F.lit("maxSpacesPerHome").alias("quota_key"),
                             F.coalesce("spaces", F.lit(0)).alias("used")),
                    F.struct(F.lit("maxCircuitsPerHome").alias("quota_key"),
                             F.coalesce("circuits", F.lit(0)).alias("used"))))))
    usage = per_tenant.unionByName(per_home)
    cloud = (capability_matrix(capabilities).filter(F.col("capability_id") == CLOUD_SAVE)
             .select("tier", F.col("allowed").alias("cloud_allowed")))
    q = F.col("quota")
    return (tenant_tiers(usage, users)
            .join(quota_matrix(tier_quotas), ["tier", "quota_key"], "left")
            .join(cloud, "tier", "left")
            .select(*HK, "quota_key", F.col("used").cast("bigint"), q.cast("int"),
                    F.when(q.isNotNull(), (q >= 0) & (F.col("used") > q)).alias("over"),
                    F.when(q.isNotNull(), ((q == -1) | (F.col("used") < q))
                           & F.coalesce(F.col("cloud_allowed"), F.lit(False))).alias("can_add")))


def view_capability(view: Column) -> Column:
    """Capability that guards editing a design view."""
    overrides = F.create_map(*[x for v, c in rules.VIEW_CAPABILITY_OVERRIDES.items()
                               for x in (F.lit(v), F.lit(c))])
    return F.coalesce(F.try_element_at(overrides, view), F.concat(F.lit("design."), view))


def audit_view_entitlements(nodes: DataFrame, users: DataFrame,
                            capabilities: DataFrame) -> DataFrame:
    """Nodes in design views the home owner's tier may not edit.

    The forbidden (tenant, capability) pairs are found first at tenant
    level, so the node scan meets one small table in a single join.
    """
    caps = (_per_tier(capabilities.select("capability_id", "min_tier"))
            .filter(F.col("rank") < tier_rank(F.col("min_tier")))
            .select("tier", "capability_id", F.col("min_tier").alias("required_tier")))
    typed = (nodes.filter(F.col("design_view").isNotNull())
             .select(*HK, "node_id", "design_view",
                     view_capability(F.col("design_view")).alias("capability_id"))
             .distinct())
    tenants = typed.select("tenant_id").distinct()
    forbidden = (tenant_tiers(tenants, users)
                 .join(caps, "tier")
                 .select("tenant_id", "capability_id", F.col("tier").alias("owner_tier"),
                         "required_tier"))
    return (typed.join(forbidden, ["tenant_id", "capability_id"])
            .select(*HK, "node_id", "design_view", "capability_id", "owner_tier",
                    "required_tier"))
