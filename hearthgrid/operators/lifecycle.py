"""Home lifecycle: change detection, address corrections, cloud promotion.

IRIs embed the home ID (``urn:home:<id>``), so re-keying rewrites every
IRI of the home on a delimiter: ``-10`` never matches inside ``-100``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.functions import homeid
from hearthgrid.operators import identity as I
from hearthgrid.operators.access import tenant_tiers
from hearthgrid.operators.homes import HOME_IRI_PREFIX
from hearthgrid.operators.statements import link_statements, node_statements

CLOUD_MIN_RANK = 2


def home_fingerprints(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(HK, fingerprint): SHA-256 over the sorted hashes of a home's
    statements, so any added, removed or changed statement changes it."""
    st = node_statements(nodes).unionByName(link_statements(links)).distinct()
    hashed = st.select(*HK, F.sha2(F.concat_ws("\u0001", "subject", "predicate", "object"), 256)
                       .alias("h"))
    return hashed.groupBy(*HK).agg(
        F.sha2(F.array_join(F.sort_array(F.collect_list("h")), ""), 256).alias("fingerprint"))


def changed_homes(current: DataFrame, previous: DataFrame | None, version: str) -> DataFrame:
    """(HK, fingerprint, reason) for homes to reprocess: new, changed
    content, a new job version, or removed since the last run."""
    now = current.withColumn("version", F.lit(version))
    if previous is None:
        return now.select(*HK, "fingerprint", F.lit("new").alias("reason"))
    prev = previous.select(*HK, F.col("fingerprint").alias("prev_fp"),
                           F.col("version").alias("prev_version"))
    j = now.join(prev, list(HK), "full")
    reason = (F.when(F.col("fingerprint").isNull(), "removed")
              .when(F.col("prev_fp").isNull(), "new")
              .when(F.col("prev_version") != F.col("version"), "version")
              .when(F.col("prev_fp") != F.col("fingerprint"), "content"))
    return j.select(*HK, "fingerprint", reason.alias("reason")).filter(F.col("reason").isNotNull())


def rewrite_iri(value: Column, old_id: Column, new_id: Column) -> Column:
    """Replaces the home IRI prefix of ``value`` when it names the old home
    exactly or is followed by ``/`` or ``:``; other text is left alone."""
    old = F.concat(F.lit(HOME_IRI_PREFIX), old_id)
    hit = (value == old) | value.startswith(F.concat(old, F.lit("/"))) | \
        value.startswith(F.concat(old, F.lit(":")))
    tail = F.substring(value, F.length(old) + 1, F.length(value))
    return F.when(old_id.isNotNull() & hit,
                  F.concat(F.lit(HOME_IRI_PREFIX), new_id, tail)).otherwise(value)


def correct_addresses(homes: DataFrame, fixes: DataFrame, now: _dt.datetime) -> DataFrame:
    """Applies address corrections (HK plus new country, postal_code,
    street_name, street_number). A draft home is re-keyed in place; an
    active home is archived and a new draft created under the new ID; an
    archived home stays as it is. Returns (tenant_id, old_home_id, home_id, creation_status, action)."""
    ts = F.lit(now).cast("timestamp")
    target = homes.select(*HK, "creation_status").distinct().where(
        "creation_status in ('draft', 'active')").join(fixes, list(HK))
    requests = target.select(
        F.concat_ws("|", "tenant_id", "home_id").alias("request_id"), "tenant_id",
        F.col("home_id").alias("old_home_id"), "creation_status",
        homeid.base_id(F.col("country"), F.col("postal_code"), F.col("street_name"),
                       F.col("street_number")).alias("base_id"))
    unchanged = requests.filter(homeid.id_base(F.col("old_home_id")) == F.col("base_id"))
    moving = requests.join(unchanged.select("request_id"), "request_id", "left_anti")
    keyed = (I.allocate_suffixes(moving.select("request_id", "tenant_id", "base_id",
                                               F.col("old_home_id").alias("order_key")),
                                 I.taken_suffixes(homes), order=("order_key", "request_id"))
             .join(moving.select("request_id", "old_home_id", "creation_status"), "request_id"))
    draft = keyed.filter(F.col("creation_status") == "draft").select(
        "tenant_id", "old_home_id", "home_id", F.lit("draft").alias("creation_status"),
        F.lit("rekeyed").alias("action"))
    active = keyed.filter(F.col("creation_status") != "draft")
    archived = active.select("tenant_id", "old_home_id", F.col("old_home_id").alias("home_id"),
                             F.lit("archived").alias("creation_status"),
                             F.lit("archived").alias("action"))
    created = active.select("tenant_id", "old_home_id", "home_id",
                            F.lit("draft").alias("creation_status"),
                            F.lit("created").alias("action"))
    return (draft.unionByName(archived).unionByName(created)
            .withColumn("changed_at", ts))


def promote_to_cloud(local: DataFrame, homes: DataFrame, users: DataFrame,
                     nodes: DataFrame, links: DataFrame
                     ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(promoted homes, id_map, nodes, links) for local homes of owners at
    standard tier or above. A clash with a stored home takes the next free
    suffix, and the description records its old ID; others keep theirs.
    Storage becomes cloud and the owner's tier is set; the graph is
    re-keyed. ``homes`` are those stored in the cloud already. Repeated
    rows of a local home move together."""
    owners = tenant_tiers(local.select("tenant_id").distinct(), users)
    eligible = (local.join(owners.filter(F.col("rank") >= CLOUD_MIN_RANK)
                           .select("tenant_id", "tier"), "tenant_id")
                .withColumn("import_id", F.concat_ws("|", "tenant_id", "home_id")))
    decided = I.resolve_import_conflicts(eligible.select("import_id", *HK).distinct(), homes,
                                         "keep_both")
    id_map = decided.select("tenant_id", F.col("incoming_home_id").alias("old_home_id"),
                            F.col("home_id").alias("new_home_id"))
    promoted = (eligible.join(id_map.withColumnRenamed("old_home_id", "home_id"), list(HK))
                .select(*[c for c in eligible.columns if c not in ("home_id", "iri",
                                                                   "description", "import_id")],
                        F.col("new_home_id").alias("home_id"),
                        F.concat(F.lit(HOME_IRI_PREFIX), F.col("new_home_id")).alias("iri"),
                        F.when(F.col("home_id") == F.col("new_home_id"), F.col("description"))
                        .otherwise(F.concat_ws(" ", F.col("description"), F.concat(
                            F.lit("(promoted from "), F.col("home_id"), F.lit(")"))))
                        .alias("description"),
                        F.lit("cloud").alias("storage")))
    m = id_map.withColumnRenamed("old_home_id", "home_id")

    def rekey(df: DataFrame, iri_cols: list[str]) -> DataFrame:
        j = df.join(m, list(HK))
        out = [F.col(c) for c in df.columns if c not in ("home_id", *iri_cols)]
        out += [rewrite_iri(F.col(c), F.col("home_id"), F.col("new_home_id")).alias(c)
                for c in iri_cols]
        return j.select(*out, F.col("new_home_id").alias("home_id")).select(*df.columns)

    return promoted, id_map, rekey(nodes, ["node_id"]), rekey(links, ["source", "target"])
