"""Norms kept as data: conditional shapes for elements of any class.

A shape is a row: for homes of a ``country``, elements of a ``class`` (or
below it) whose values meet all ``conditions`` must keep the value at
``path`` within an inclusive ``bound``. A new row adds a rule; no code
changes. Shapes are few, so they are sent to every task; elements are
gathered once whatever the number of shapes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.functions.paths import shortest_paths

SHAPE = ("norm_id string, country string, class string, conditions map<string,string>, path string, "
         "bound_kind string, bound decimal(18,6)")
NUMBER = r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def lineage(classes: DataFrame) -> DataFrame:
    """``class, ancestor`` of every ``class, superclass``; each class is its
    own ancestor, and loops end."""
    own = classes.select("class", F.col("class").alias("ancestor"))
    above = shortest_paths(classes, [], "class", "superclass").select(
        "class", F.col("superclass").alias("ancestor"))
    return own.unionByName(above).distinct()


def below(names: DataFrame, classes: DataFrame) -> DataFrame:
    """``ancestor, members``: each named class with all classes below it,
    also when the vocabulary lacks the name. ``names`` has ``ancestor``."""
    named = names.where("ancestor is not null").distinct()
    return (named.join(lineage(classes), "ancestor", "left").groupBy("ancestor")
            .agg(F.array_union(F.array("ancestor"), F.collect_set("class")).alias("members")))


def typed_values(table: DataFrame) -> Column:
    """Every plain column as ``path, value``; ``max_points`` is ``maxPoints``."""
    skip = {*HK, "node_id", "class"}
    plain = [c for c, kind in table.dtypes if c not in skip and not kind.startswith(("array", "map", "struct"))]
    return F.array(*[F.struct(F.lit(re.sub("_(.)", lambda m: m[1].upper(), c)).alias("path"),
                              F.col(c).cast("string").alias("value")) for c in plain])


def elements(nodes: DataFrame, tables: list[DataFrame], paths: list[str]) -> DataFrame:
    """One row per element: HK, node_id, its classes, and its distinct values
    at ``paths`` from the properties of ``nodes`` and the typed ``tables``."""
    entries = F.transform(F.map_entries("properties"), lambda e: F.struct(
        e["key"].alias("path"), e["value"].alias("value")))
    rows = nodes.select(*HK, "node_id", "class", entries.alias("found"))
    for table in tables:
        rows = rows.unionByName(table.select(*HK, "node_id", "class", typed_values(table).alias("found")))
    wanted = F.filter("found", lambda e: e["path"].isin(*paths) & e["value"].isNotNull())
    return (rows.where("node_id is not null")
            .groupBy(*HK, "node_id")
            .agg(F.collect_set("class").alias("classes"),
                 F.array_distinct(F.flatten(F.collect_set(wanted))).alias("held")))


def shape_gaps(homes: DataFrame, found: DataFrame, shapes: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per element, norm, path and bound that some value breaks.

    Text that is no plain number breaks every bound; ``actual`` is the number
    furthest beyond, null if only text breaks it. Missing values pass.
    """
    members = below(shapes.select(F.col("class").alias("ancestor")), classes)
    rules = shapes.join(members, F.col("class") == F.col("ancestor")).select(
        "norm_id", F.upper(F.trim("country")).alias("country"), "members",
        F.coalesce(F.map_entries("conditions"), F.array()).alias("conditions"), "path", "bound_kind", "bound")
    met = F.forall("conditions", lambda c: F.exists(
        "held", lambda e: (e["path"] == c["key"]) & (e["value"] == c["value"])))
    number = F.when(F.col("value").rlike(NUMBER), F.col("value").try_cast("double"))
    beyond = F.when(F.col("bound_kind") == "max", F.col("actual") > F.col("bound").cast("double")) \
        .otherwise(F.col("actual") < F.col("bound").cast("double"))
    # The few broken rows alone meet the homes.
    broken = (found.select(*HK, "node_id", "classes", "held", F.inline("held"))
              .join(F.broadcast(rules), "path")
              .where(F.arrays_overlap("classes", "members") & met)
              .withColumn("actual", number).where(F.col("actual").isNull() | beyond))
    covered = homes.select(*HK, F.upper(F.trim("country")).alias("country"))
    return (broken.join(covered, [*HK, "country"], "left_semi")
            .groupBy(*HK, "node_id", "norm_id", "path", "bound_kind", "bound")
            .agg(F.max("actual").alias("most"), F.min("actual").alias("least"))
            .select(*HK, "node_id", "norm_id", "path", "bound_kind", "bound",
                    F.when(F.col("bound_kind") == "max", F.col("most")).otherwise(F.col("least")).alias("actual")))


def audit_shapes(homes: DataFrame, nodes: DataFrame, tables: list[DataFrame], shapes: DataFrame,
                 classes: DataFrame) -> DataFrame:
    """The gaps of all elements of ``nodes`` and ``tables`` under ``shapes``
    (columns as in ``SHAPE``), with the class tree ``class, superclass``."""
    named = shapes.select(F.explode(F.array_append(F.coalesce(
        F.map_keys("conditions"), F.array().cast("array<string>")), F.col("path"))).alias("path"))
    paths = [r.path for r in named.distinct().collect()]  # as many as rules name
    return shape_gaps(homes, elements(nodes, tables, paths), shapes, classes)
