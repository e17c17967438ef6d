"""Mixing of sources to target weights under a token budget.

Documents hang in a tree, such as domain, language and source. The budget
flows down the tree by weight. What a branch cannot use, because its
documents run out after the allowed number of epochs, goes to its siblings,
and only what these cannot use either goes to the siblings of its parent.

A leaf's budget is spent on whole epochs, then on a prefix of one more
epoch, in which its documents stand in a seeded random order. The prefix
ends at a cutoff in that order, so choosing documents needs no sort of a
leaf and no shuffle of texts.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.llm.stored import small_table, written

#: Parts of a leaf's order whose tokens are summed before the cutoff is
#: looked for in one of them.
PARTS = 4096


def share(budget: float, weights: list[float], least: list[float], most: list[float]) -> list[float]:
    """Splits a budget by weight within each part's bounds; what a bound
    cuts off or adds is settled among the others by weight."""
    budget = min(max(budget, sum(least)), sum(most))
    low, high = 0.0, 1.0

    def given(level: float) -> list[float]:
        return [min(max(level * w, a), b) for w, a, b in zip(weights, least, most)]

    while sum(given(high)) < budget * (1 - 1e-12) and high < 1e300:
        high *= 2
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(given(level)) < budget else (low, level)
    return given(high)


def leaf_budgets(supply: dict[tuple, int], weights: dict[tuple, float], budget: float,
                 least_epochs: float, most_epochs: float) -> dict[tuple, float]:
    """Tokens for each leaf (a path of names). ``weights`` maps paths of any
    length to the weight among siblings; others weigh 1."""
    below: dict[tuple, float] = defaultdict(float)
    children: dict[tuple, set[tuple]] = defaultdict(set)
    for leaf, tokens in supply.items():
        for depth in range(len(leaf) + 1):
            below[leaf[:depth]] += tokens
            if depth:
                children[leaf[:depth - 1]].add(leaf[:depth])
    given, todo = {(): budget}, [()]
    while todo:
        node = todo.pop()
        parts = sorted(children.get(node, ()), key=repr)
        given |= zip(parts, share(given[node], [weights.get(p, 1.0) for p in parts],
                                  [least_epochs * below[p] for p in parts],
                                  [most_epochs * below[p] for p in parts]))
        todo += parts
    return {leaf: given[leaf] for leaf in supply}


def mix(docs: DataFrame, path: dict[str, str], weights: dict[tuple, float],
        budget: float = 1.0, least_epochs: float = 0, most_epochs: float = 4, seed: int = 0,
        tokens: str | None = None, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` repeated or dropped to meet the weights, with ``epoch``
    (from 1) and the columns of ``path``.

    ``path`` names the tree's levels and the SQL expression that gives a
    row its branch; a null
    branch is the branch "none". ``budget`` is a multiple of all tokens in
    ``docs``; every leaf gets between ``least_epochs`` and ``most_epochs``
    of its own. ``tokens`` estimates a row's tokens, by default a quarter of
    its bytes and one more, so null and empty texts count as one. A leaf
    may exceed its budget by one document, and by those that repeat its id
    and text. Existing columns named like the added ones are replaced.
    """
    levels = list(path)
    tokens = F.expr(tokens or f"coalesce(octet_length({text}) div 4, 0) + 1")
    # Place in the leaf's random order, 0 to 2^63 - 1.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text)), 1)
    branches = {name: F.coalesce(F.expr(branch).cast("string"), F.lit("none"))
                for name, branch in path.items()}
    slim = written(docs.select(*(c.alias(n) for n, c in branches.items()),
                               tokens.cast("long").alias("tokens"), place.alias("place")), "mixing")
    # One row for each leaf.
    supply = {tuple(r[n] for n in levels): r["tokens"] for r in
              slim.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).collect()}
    budgets = leaf_budgets(supply, weights, budget * sum(supply.values()), least_epochs, most_epochs)
    plan = small_table(docs.sparkSession, [
        (*leaf, *divmod(round(given), supply[leaf])) for leaf, given in budgets.items()],
        ", ".join([*(f"{n} string" for n in levels), "epochs int", "rest long"]))

    part = F.floor(F.col("place") / (2**63 // PARTS)).cast("int")
    sums = slim.groupBy(*levels, part.alias("part")).agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy(*levels).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # The part in which each leaf's prefix ends.
    last = (sums.withColumn("ahead", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
            .join(plan, levels)
            .where("ahead < rest and rest <= ahead + tokens").select(*levels, "part", "ahead", "rest"))
    # Written, as the plan below, so that Spark knows the size when it
    # chooses how to join: there may be few leaves or millions.
    last = written(last, "mixing")
    upto = Window.partitionBy(*levels).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cutoffs = (slim.withColumn("part", part).join(last, [*levels, "part"])
               .withColumn("ahead", F.col("ahead") + F.coalesce(F.sum("tokens").over(upto), F.lit(0)))
               .where("ahead < rest").groupBy(*levels).agg(F.max("place").alias("_cutoff")))
    plan = written(plan.join(cutoffs, levels, "left"), "mixing").select(
        *levels, F.col("epochs").alias("_epochs"), F.coalesce("_cutoff", F.lit(-1)).alias("_cutoff"))
    copies = F.col("_epochs") + (F.col("_place") <= F.col("_cutoff")).cast("int")
    return (docs.withColumns(branches | {"_place": place}).join(plan, levels)
            .withColumn("_copies", copies).where("_copies > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .drop("_epochs", "_cutoff", "_place", "_copies"))
