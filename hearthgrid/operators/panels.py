"""Distribution boards and the slots of their panel templates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.operators.graph import feeds_closure

SLOTS = "array<struct<position:int,allowed_type:string,default_breaker:string>>"


def expand_panel_templates(boards: DataFrame, slots: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per board, position and breaker.

    Positions are those of the board's template and any other that holds a
    breaker. An empty slot gets its template's default breaker. ``disallowed``
    marks breakers outside the template's positions and those whose type is
    not the slot's or below it in the platform's vocabulary. A board's rows
    are built from its own record, so boards are not shuffled.
    """
    templates = slots.groupBy("template").agg(F.array_sort(F.collect_set(
        F.struct("position", "allowed_type", "default_breaker"))).alias("slots"))
    installed = F.array_distinct(F.filter(
        F.coalesce("breakers", F.array().cast("array<struct<position:int,breaker_type:string>>")),
        lambda b: b["position"].isNotNull() & b["breaker_type"].isNotNull()))
    of_board = (boards.join(templates, "template", "left")
                .select(*HK, "board_id", installed.alias("installed"),
                        F.coalesce("slots", F.array().cast(SLOTS)).alias("slots")))

    def row(position, breaker, source, allowed, has_slot):
        return F.struct(position.alias("position"), breaker.alias("breaker"), source.alias("source"),
                        allowed.alias("allowed_type"), F.lit(has_slot).alias("has_slot"))

    def fill(slot):
        held = F.filter("installed", lambda b: b["position"] == slot["position"])
        default = slot["default_breaker"]
        source = F.when(default.isNull(), "empty").otherwise("default")
        return F.when(F.size(held) == 0, F.array(
            row(slot["position"], default, source, slot["allowed_type"], True))).otherwise(
            F.transform(held, lambda b: row(b["position"], b["breaker_type"], F.lit("installed"),
                                            slot["allowed_type"], True)))

    beyond = F.transform(
        F.filter("installed", lambda b: ~F.exists("slots", lambda s: s["position"] == b["position"])),
        lambda b: row(b["position"], b["breaker_type"], F.lit("installed"),
                      F.lit(None).cast("string"), False))
    rows = of_board.select(*HK, "board_id", F.inline(
        F.concat(F.flatten(F.transform("slots", fill)), beyond))).distinct()

    # Superclasses of any distance; the platform's vocabulary is small.
    steps = vocabulary.where("tenant_id = 'platform' and superclass is not null").select(
        "tenant_id", F.lit("").alias("home_id"), F.col("class").alias("source"),
        F.col("superclass").alias("target"), F.lit("feeds").alias("predicate"))
    above = feeds_closure(steps).select(F.col("upstream").alias("breaker"),
                                        F.col("downstream").alias("allowed_type"),
                                        F.lit(True).alias("below"))
    fits = (F.col("breaker") == F.col("allowed_type")) | F.coalesce("below", F.lit(False))
    return rows.join(above, ["breaker", "allowed_type"], "left").select(
        *HK, "board_id", "position", "breaker", "source", "allowed_type",
        (~F.col("has_slot") | F.coalesce(~fits, F.lit(False))).alias("disallowed"))
