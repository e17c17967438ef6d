"""Design saves: the save log reduced per home, and whole-graph replacement.

A save replaces the home's whole graph, so nodes it omits vanish. The
latest save per home is an aggregate (``max_by`` over an ordering
struct), which combines map-side and needs no sort of a home's saves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid import HK

SAVE_PAYLOAD = "struct<home:string,version:bigint,nodes:array<struct<id:string,type:string>>>"


def save_events(home_events: DataFrame) -> DataFrame:
    """Save events, each event_id once."""
    return (home_events.filter(F.col("kind") == "save")
            .select("event_id", *HK, "ts", "user_id", "version", "payload").distinct())


def latest_designs(saves: DataFrame) -> DataFrame:
    """The last save per home: highest version, then latest ts, then
    highest event_id."""
    # A null version ranks below every version.
    order = F.struct("version", "ts", "event_id")
    best = F.max_by(F.struct("version", "ts", "event_id", "user_id", "payload"), order)
    return (saves.groupBy(*HK).agg(best.alias("s"))
            .select(*HK, "s.version", F.col("s.ts").alias("last_modified"), "s.event_id",
                    "s.user_id", "s.payload"))


def apply_saves(nodes: DataFrame, saves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(snapshot, rejects): the current nodes with each saved home's graph
    replaced by its latest save; a latest save whose payload does not parse
    leaves the home unchanged and is rejected."""
    latest = (latest_designs(saves)
              .withColumn("parsed", F.from_json("payload", SAVE_PAYLOAD)))
    ok = F.col("parsed").isNotNull() & F.col("parsed.nodes").isNotNull()
    rejects = latest.filter(~ok).select(
        "event_id", *HK,
        F.lit("payload is not a JSON object with a nodes array").alias("error"))
    good = latest.filter(ok)
    saved = (good.select(*HK, F.inline("parsed.nodes"))
             .filter(F.col("id").isNotNull())
             .groupBy(*HK, F.col("id").alias("node_id"))
             .agg(F.max("type").alias("class"))
             .withColumn("source", F.lit("save")))
    untouched = (nodes.select(*HK, "node_id", "class").distinct()
                 .join(good.select(*HK), list(HK), "left_anti")
                 .groupBy(*HK, "node_id").agg(F.max("class").alias("class"))
                 .withColumn("source", F.lit("current")))
    return saved.unionByName(untouched), rejects
