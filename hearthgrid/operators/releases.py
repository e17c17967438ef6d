"""Releases of the vocabulary: what they hold, and what a new one breaks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.operators.shapes import below


class Release(NamedTuple):
    classes: DataFrame  # class, superclass
    properties: DataFrame  # predicate, domain, range; null ends take anything


def vocabulary_impact(elements: DataFrame, links: DataFrame, old: Release, new: Release) -> DataFrame:
    """Elements and links of stored designs that are valid under only one of
    two releases: HK, subject, object, problem, term and change (``added`` by
    the new release or ``cleared``).

    ``elements`` has HK, node_id and class, one row per class of an element.
    An element's class must exist. A link's predicate must exist, and where
    it names a domain or range, an end that is an element must be of that
    class or one below it in that release. Null classes are no classes.
    """
    known = elements.where("node_id is not null").select(*HK, "node_id", "class")
    present = [release.classes.select("class", F.lit(True).alias(f"{name}_has")).distinct()
               for name, release in (("old", old), ("new", new))]
    terms = present[0].join(present[1], "class", "full").where("old_has is null or new_has is null")
    # Only classes that one release lacks matter, and these are few.
    gone = known.join(F.broadcast(terms), "class").select(
        *HK, F.col("node_id").alias("subject"), F.lit(None).cast("string").alias("object"),
        F.lit("class").alias("problem"), F.col("class").alias("term"),
        F.when(F.col("new_has").isNull(), "added").otherwise("cleared").alias("change"))

    def bounds(release: Release, name: str) -> DataFrame:
        """Each predicate with the classes its ends may have."""
        ends = release.properties.select(F.explode(F.array("domain", "range")).alias("ancestor"))
        members = below(ends, release.classes).withColumn("members", F.array_sort("members"))
        rows = release.properties
        for end in ("domain", "range"):
            rows = rows.join(members.select(F.col("ancestor").alias(end), F.col("members").alias(f"{name}_{end}")),
                             end, "left")
        return rows.select("predicate", f"{name}_domain", f"{name}_range", F.lit(True).alias(f"{name}_has"))

    # Only what the releases judge differently can change: a link is looked
    # up by those of its ends alone whose allowed classes differ.
    judged = bounds(old, "old").join(bounds(new, "new"), "predicate", "full").select(
        "predicate", F.inline(F.array(*[
            F.struct(F.lit(problem).alias("problem"), before.alias("before"), after.alias("after"))
            for problem, before, after in (
                ("property", *[F.when(F.col(f"{name}_has").isNull(), F.array().cast("array<string>"))
                               for name in ("old", "new")]),
                ("domain", F.col("old_domain"), F.col("new_domain")),
                ("range", F.col("old_range"), F.col("new_range")))]))
    ).where(~F.col("before").eqNullSafe(F.col("after")))
    edges = links.select(*HK, "source", "target", "predicate").join(
        F.broadcast(judged.select("predicate", "problem").distinct()), "predicate")
    types = known.groupBy(*HK, "node_id").agg(F.collect_set("class").alias("types"))
    end = F.when(F.col("problem") == "domain", F.col("source")).otherwise(F.col("target"))
    typed = edges.where("problem <> 'property'").withColumn("node_id", end).join(types, [*HK, "node_id"])
    # No class fits the empty set that stands for an unknown predicate.
    found = typed.drop("node_id").unionByName(edges.where("problem = 'property'").withColumn(
        "types", F.array().cast("array<string>")))

    def breaks(side: str) -> Column:
        return F.coalesce(~F.arrays_overlap("types", side), F.lit(False))

    moved = (found.join(F.broadcast(judged), ["predicate", "problem"])
             .where(breaks("before") != breaks("after"))
             .select(*HK, F.col("source").alias("subject"), F.col("target").alias("object"), "problem",
                     F.col("predicate").alias("term"),
                     F.when(breaks("after"), "added").otherwise("cleared").alias("change")))
    return gone.unionByName(moved).distinct()


def vocabulary_graph(terms: DataFrame, nodes: DataFrame, links: DataFrame, value_property: str,
                     value_prefix: str) -> DataFrame:
    """Every term of ``terms`` with ``n_uses`` and ``n_homes`` in the fleet,
    0 for unused ones.

    ``terms`` has ``kind`` and ``term`` and keeps its other columns. A
    ``class`` is used by nodes of exactly that class, a ``property`` by links
    with that predicate, and a ``value`` by nodes whose ``value_property`` is
    the term without ``value_prefix``. Repeated rows count once.
    """
    def uses(table: DataFrame, kind: str, term: Column, subject: str, other: Column) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), term.alias("term"), *HK,
                            F.col(subject).alias("subject"), other.alias("object"))

    nothing = F.lit(None).cast("string")
    value = F.concat(F.lit(value_prefix), F.try_element_at("properties", F.lit(value_property)))
    used = (uses(nodes, "class", F.col("class"), "node_id", nothing)
            .unionByName(uses(nodes, "value", value, "node_id", nothing))
            .unionByName(uses(links, "property", F.col("predicate"), "source", F.col("target"))))
    # The vocabulary is small; what it lacks is dropped before the shuffle.
    counts = (used.join(F.broadcast(terms.select("kind", "term").distinct()), ["kind", "term"], "left_semi")
              .distinct()
              .groupBy("kind", "term", *HK).agg(F.count("*").alias("n"))
              .groupBy("kind", "term").agg(F.sum("n").alias("n_uses"), F.count("*").alias("n_homes")))
    return terms.join(counts, ["kind", "term"], "left").fillna(0, ["n_uses", "n_homes"])
