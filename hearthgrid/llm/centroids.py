"""Grouping of vectors around centroids, with exact integer arithmetic.

Components become integers, ``floor(256 * x)``. A vector looks for its
nearest centroid among centroids sorted by the mean of their components. It
starts at its own mean and goes outward, the nearer mean first. Two
inequalities bound the squared distance from below: ``width`` times the
squared difference of means, and that plus the squared difference of
deviations (lengths after the mean is taken off). Where the first exceeds
the best distance so far, the search ends, since all other centroids lie
further out; where the second does, a centroid is skipped. The rest is
measured in whole numbers.

All vectors of a batch search side by side. Tasks send their sums per
centroid; the driver holds the centroids alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.stored import small_table, written

#: Components are held within this range, so that no distance overflows.
MOST = 1 << 26


class Clustering(NamedTuple):
    members: DataFrame  # id, cluster, distance
    centroids: DataFrame  # cluster, centroid, n, inertia


def means_and_deviations(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    means = rows.mean(1)
    return means, np.sqrt(((rows - means[:, None]) ** 2).sum(1))


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(number of the nearest centroid, squared distance) of each row, ties
    to the smaller number, and how many distances were measured."""
    n, width = rows.shape
    order = np.argsort(centroids.mean(1), kind="stable")
    middle, spread = means_and_deviations(centroids[order])
    mean, deviation = means_and_deviations(rows)
    # A place beyond either end is infinitely far.
    middle = np.concatenate((middle, [np.inf]))
    up = np.searchsorted(middle, mean)
    down = up - 1
    best = np.full(n, np.iinfo(np.int64).max)
    label = np.full(n, len(centroids))
    live, measured = np.arange(n), 0
    while len(live):
        below, above = mean[live] - middle[down[live]], middle[up[live]] - mean[live]
        below[down[live] < 0] = np.inf
        nearer = below <= above
        at = np.where(nearer, down[live], up[live])
        # A little less than the bound, for rounding.
        bound = width * np.minimum(below, above) ** 2 * (1 - 1e-9) - 1e-6
        on = bound <= best[live]
        on[np.isinf(bound)] = False
        live, at, bound, nearer = live[on], at[on], bound[on], nearer[on]
        both = bound + (deviation[live] - spread[at]) ** 2 * (1 - 1e-9) - 1e-6
        close = both <= best[live]
        who, which = live[close], order[at[close]]
        distance = ((rows[who] - centroids[which]) ** 2).sum(1)
        better = (distance < best[who]) | (distance == best[who]) & (which < label[who])
        best[who[better]], label[who[better]] = distance[better], which[better]
        measured += len(who)
        down[live[nearer]] -= 1
        up[live[~nearer]] += 1
    return label, best, measured


def cluster(vectors: DataFrame, count: int, rounds: int, seed: int = 0, width: int = 64,
            id_column: str = "vec_id", vector: str = "embedding") -> Clustering:
    """``count`` clusters of the vectors with ``width`` components.

    The first centroids are the vectors whose ``seed:id`` has the smallest
    SHA-256 in hexadecimal, in that order, ties to the smaller vector. Each
    of ``rounds`` rounds assigns every vector to its nearest centroid, ties
    to the smaller number, and moves each centroid to the mean of its
    vectors, rounded down; one without vectors stays.

    Null vectors, those of another width and those with a null or
    non-finite component take no part. Rows with a null id are members but
    never first centroids. Repeated rows count each. Fewer vectors than
    ``count`` make fewer clusters; an empty table makes none. Components
    beyond 2^26 in size are held at that.
    """
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-MOST), F.least(
        F.lit(MOST), F.floor(x.cast("double") * 256))).cast("long"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(vectors.where(F.size(vector) == width).where(F.coalesce(fine, F.lit(False)))
                   .select(F.col(id_column).alias("id"), whole.alias("v")), "centroids")
    first = (rows.where("id is not null")
             .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "v")
             .select("v").limit(count).toArrow())
    centroids = matrix(first["v"], width)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, distance, _ = nearest_centroids(matrix(batch.column("v"), width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(label.astype(np.int32)), pa.array(distance)],
                ["id", "cluster", "distance"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width), np.int64)
        sizes = np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = matrix(batch.column("v"), width)
            label = nearest_centroids(vectors, centroids)[0]
            np.add.at(sums, label, vectors)
            sizes += np.bincount(label, minlength=len(sizes))
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(np.arange(len(sizes), dtype=np.int32), width),
            "place": np.tile(np.arange(width, dtype=np.int32), len(sizes)),
            "total": sums.ravel(), "n": np.repeat(sizes, width)})

    for _ in range(rounds if len(centroids) else 0):
        sums = (rows.mapInArrow(summed, "cluster int, place int, total long, n long")
                .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                .where("n > 0").toArrow())  # at most one row per component of a centroid
        centroids = centroids.copy()
        centroids[sums["cluster"].to_numpy(), sums["place"].to_numpy()] = \
            sums["total"].to_numpy() // sums["n"].to_numpy()

    kind = rows.schema["id"].dataType.simpleString()
    members = (rows.mapInArrow(assigned, f"id {kind}, cluster int, distance long") if len(centroids)
               else rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")))
    members = written(members, "centroids")
    table = small_table(vectors.sparkSession, list(enumerate(centroids.tolist())),
                        "cluster int, centroid array<long>")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("distance").alias("inertia"))
    return Clustering(members.withColumnRenamed("id", id_column),
                      table.join(sizes, "cluster", "left").fillna(0, ["n", "inertia"]))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64, copy=False)
