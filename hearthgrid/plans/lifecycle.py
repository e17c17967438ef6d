"""Vocabulary, change-detection and lifecycle jobs over a fleet root."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.operators import compliance as C
from hearthgrid.operators import lifecycle as L
from hearthgrid.operators import vocabulary as V
from hearthgrid.session import storage_root
from hearthgrid.sources.snapshots import committed_runs, read_current, write_snapshot
from hearthgrid.sources.tables import Fleet

# The version of the derived-data jobs; a new version reprocesses every home.
JOB_VERSION = "1"
DEFAULT_NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def class_table(spark: SparkSession, root: str, cls: str = "Space") -> DataFrame:
    """Typed property columns of every node of a class and its subclasses."""
    return V.class_table(Fleet(spark, root).nodes, cls)


def check_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    f = Fleet(spark, root)
    return V.check_vocabulary(f.nodes, f.links)


def localize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Gap-report rows with their message in the home's language."""
    f = Fleet(spark, root)
    gaps = C.gap_report(f.circuits, C.active_norms(f.homes, distinct=False))
    return V.localize_labels(gaps, f.homes).select(*HK, "node_id", "norm_id", "path", "label",
                                                   "label_lang")


def changed_homes(spark: SparkSession, root: str, version: str = JOB_VERSION,
                  state: str | None = None) -> DataFrame:
    """Homes whose content fingerprint or job version changed since the
    last run over this root; the fingerprints of this run become the new
    state."""
    state = state or f"{storage_root(spark)}/home_fingerprints/{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    f = Fleet(spark, root)
    current = L.home_fingerprints(f.nodes, f.links).cache()
    previous = read_current(spark, state) if committed_runs(spark, state) else None
    changes = L.changed_homes(current, previous, version).cache()
    changes.count()
    write_snapshot(current.withColumn("version", F.lit(version)), state)
    return changes


def correct_addresses(spark: SparkSession, root: str, fixes: DataFrame,
                      now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return L.correct_addresses(Fleet(spark, root).homes, fixes, now)


def promote_to_cloud(spark: SparkSession, root: str, local: DataFrame,
                     stored: DataFrame | None = None) -> DataFrame:
    """Promotes local homes of standard-or-higher owners; returns the id map
    with the number of re-keyed nodes and links per home. ``stored`` holds
    the homes in cloud storage, by default the whole ``homes`` table."""
    f = Fleet(spark, root)
    promoted, id_map, nodes, links = L.promote_to_cloud(
        local, f.homes if stored is None else stored, f.users, f.nodes, f.links)
    n = nodes.groupBy(*HK).count().withColumnRenamed("count", "n_nodes")
    lk = links.groupBy(*HK).count().withColumnRenamed("count", "n_links")
    keyed = id_map.withColumnRenamed("new_home_id", "home_id")
    moved = promoted.groupBy(*HK, "storage").agg(
        F.max_by("description", F.coalesce("updated_at", "created_at")).alias("description"))
    return (keyed.join(moved, list(HK))
            .join(n, list(HK), "left").join(lk, list(HK), "left")
            .select("tenant_id", "old_home_id", "home_id", "storage", "description",
                    F.coalesce("n_nodes", F.lit(0)).alias("n_nodes"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
