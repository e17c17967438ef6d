"""Shortest paths between all connected pairs, by doubling.

After ``k`` rounds every pair at most ``2^k`` edges apart is known with its
distance. A longer shortest path splits at its ``2^k``-th edge into a path of
exactly that length and a rest that is known too, so a round joins only the
pairs found at full length, writes only new pairs, and a chain of a thousand
edges takes ten rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.session import storage_root


def shortest_paths(edges: DataFrame, group: list[str], source: str, target: str) -> DataFrame:
    """``group, source, target, hops``: every pair that edges connect within
    a group, with the fewest edges between them. A node on a cycle reaches
    itself. Null ends connect nothing; repeated edges count once."""
    storage_root(edges.sparkSession)
    ends = [*group, source, target]
    found = [edges.select(*ends).where(F.col(source).isNotNull() & F.col(target).isNotNull())
             .distinct().withColumn("hops", F.lit(1)).checkpoint()]
    span = 1
    while True:
        known = reduce(DataFrame.unionByName, found)
        rest = known.select(*group, F.col(source).alias("_via"), F.col(target).alias("_to"),
                            F.col("hops").alias("_more"))
        # Pairs of full length were found last.
        fresh = (found[-1].where(F.col("hops") == span).withColumnRenamed(target, "_via")
                 .join(rest, [*group, "_via"])
                 .groupBy(*group, source, F.col("_to").alias(target))
                 .agg(F.min("_more").alias("_more"))
                 .join(known, ends, "left_anti")
                 .select(*ends, (F.col("_more") + span).alias("hops")).checkpoint())
        if fresh.isEmpty():
            return known
        found.append(fresh)
        span *= 2
