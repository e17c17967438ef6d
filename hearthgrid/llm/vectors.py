"""Exact nearest vectors by inner product, with pivots.

Components become integers, ``floor(256 * x)``. Distances to a few pivot
vectors bound every distance from below by the triangle inequality; with
the vectors' lengths this bounds each inner product from above. A query
first scores the candidates with the best bounds. The k-th of these scores
rules out every candidate whose bound is lower; the others are scored in one
matrix product, so the result is exact.

Queries and candidates meet in blocks: each task holds a bounded number of
both, keeps the best of its block, and Spark ranks these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.llm.stored import written

PIVOTS = 24
#: Most rows of a block, on average.
BLOCK_ROWS = 4096
#: Candidates a query scores before it rules others out.
FIRST = 64
#: Queries that search a block side by side.
SIDE_BY_SIDE = 16


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray,
                  row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, score) of the ``k`` best rows of each query."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order].astype(float), row_ids[order]
    # Far-apart rows as pivots: each the farthest from those before it.
    pivots = [rows[0]]
    table = [np.sqrt(((rows - pivots[0]) ** 2).sum(1))]
    nearest = table[0]
    while len(pivots) < min(PIVOTS, len(rows)) and nearest.max() > 0:
        pivots.append(rows[nearest.argmax()])
        table.append(np.sqrt(((rows - pivots[-1]) ** 2).sum(1)))
        nearest = np.minimum(nearest, table[-1])
    out = [(np.zeros(0, np.int64),) * 3]
    for at in range(0, len(queries), SIDE_BY_SIDE):
        some, own = queries[at:at + SIDE_BY_SIDE].astype(float), query_ids[at:at + SIDE_BY_SIDE]
        scores = scores_in_reach(some, row_ids == own[:, None], rows, np.stack(pivots), np.stack(table), k)
        least = np.partition(scores, -k, axis=1)[:, -k] if k < len(rows) else np.full(len(some), -np.inf)
        for i, (of_query, bar) in enumerate(zip(scores, least), at):
            good = np.flatnonzero((of_query >= bar) & (of_query > -np.inf))
            good = good[np.argsort(-of_query[good], kind="stable")][:k]  # ties to smaller ids
            out.append((np.full(len(good), i), row_ids[good], of_query[good].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def scores_in_reach(queries: np.ndarray, barred: np.ndarray, rows: np.ndarray, pivots: np.ndarray,
                    table: np.ndarray, k: int) -> np.ndarray:
    """Scores of all rows for all queries, minus infinity for barred rows and
    for those that cannot be among the ``k`` best."""
    apart = np.zeros((len(queries), len(rows)))
    for pivot, distances in zip(pivots, table):
        reach = np.sqrt(((queries - pivot) ** 2).sum(1))
        np.maximum(apart, np.abs(distances - reach[:, None]), out=apart)
    lengths = (rows ** 2).sum(1) + (queries ** 2).sum(1)[:, None]
    bound = (lengths - apart ** 2) / 2 + 1e-9 * lengths + 1e-6  # for rounding
    bound[barred] = -np.inf
    open_ = bound > -np.inf
    if len(rows) > FIRST >= k:
        first = np.argpartition(-bound, FIRST, axis=1)[:, :FIRST]
        found = np.einsum("qd,qfd->qf", queries, rows[first])
        found[~np.take_along_axis(open_, first, 1)] = -np.inf
        open_ &= bound >= np.partition(found, -k, axis=1)[:, -k, None]
    needed = np.flatnonzero(open_.any(0))
    scores = np.full(bound.shape, -np.inf)
    scores[:, needed] = queries @ rows[needed].T
    scores[~open_] = -np.inf
    return scores


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with
    the highest integer inner product for each row of ``queries``, fewer if
    there are fewer; ties go to the smaller id. A row is no candidate for a
    query with its own id.

    Rows with a null id, a null vector, or a null or non-finite component
    take no part. Vectors of other lengths than the query's are not
    comparable and no candidates. A query id that occurs repeatedly counts
    once, with its smallest vector.
    """
    def usable(df: DataFrame) -> DataFrame:
        whole = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                        & (F.abs(x) < float("inf")))
        return (df.where(F.col(id_column).isNotNull() & F.col(vector).isNotNull())
                .where(F.coalesce(fine, F.lit(False)))
                .select(F.col(id_column).cast("long").alias("id"), whole.alias("v"))
                .withColumn("width", F.size("v")))

    rows = written(usable(vectors), "vectors")
    asked = written(usable(queries).groupBy("id").agg(F.min("v").alias("v"))
                    .withColumn("width", F.size("v")), "vectors")
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // BLOCK_ROWS))

    def part(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    # Every block of rows meets every block of queries.
    left = rows.withColumn("r", part(row_blocks)).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = asked.withColumn("q", part(query_blocks)).withColumn(
        "r", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))

    def matrix(table: pa.Table) -> np.ndarray:
        return table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(rows) and len(queries) and rows["width"][0].as_py():
            ids = queries["id"].to_numpy()
            at, other, score = best_of_block(matrix(queries), ids, matrix(rows),
                                             rows["id"].to_numpy(), k)
            found = [ids[at], other, score]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    best = left.groupBy("width", "r", "q").cogroup(right.groupBy("width", "r", "q")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
