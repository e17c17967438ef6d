"""Near-duplicate documents by min-max hashing of word shingles.

Texts are compared as sets of hashed word shingles. For each of
``BANDS * ROWS / 2`` permutations a document keeps both the smallest and
the largest permuted shingle: each agrees between two documents with a
probability equal to their Jaccard similarity, so one permutation yields
two signature values. ``ROWS`` values make a band; documents that share a
band meet in a bucket.

At similarity 0.75 a pair misses all 40 bands of 5 with probability
2e-5; at 0.8 with 1e-7.

No bucket is expanded into rows of pairs. Exact copies collapse first. In each
bucket every member is compared with the smallest member. Candidates are
confirmed on the full shingle sets and joined into components. Buckets that
still hold several components are sorted by the next band's values, which
puts the most similar members side by side, and neighbours of different
components are compared. This goes on with other orders until two in a row
add no link. In the buckets that still hold several components, all members
of different components are then compared: large buckets are split into
parts of bounded size, and tasks compare part against part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.llm.components import components
from hearthgrid.llm.stored import in_filter, key_filter, written
from hearthgrid.llm.words import lower_ascii, mixed, shingle_sets, text_slices

ROWS = 5
BANDS = 40
#: Sort orders tried in buckets that hold several components.
ORDERS = 4
#: Shingles of a part of a bucket, about; a task holds two parts.
PART_SHINGLES = 1 << 19


def band_values(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, order) values of each band of non-empty shingle sets.

    The order value holds the leading bits of the next band's signature.
    """
    count = ROWS * BANDS // 2
    draw = np.random.default_rng(75)
    factors = draw.integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 2**32, count, dtype=np.uint32)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    signature = np.empty((len(sets), 2 * count), np.uint32)
    permuted = np.empty_like(values)
    for p in range(count):
        np.multiply(values, factors[p], out=permuted)
        permuted += shifts[p]
        signature[:, 2 * p] = np.minimum.reduceat(permuted, first)
        signature[:, 2 * p + 1] = np.maximum.reduceat(permuted, first)
    signature = signature.reshape(len(sets), BANDS, ROWS).astype(np.uint64)
    bucket = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signature.shape[:2])
    for k in range(ROWS):
        bucket = mixed(bucket * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
    after = mixed(np.roll(signature, -1, axis=1))
    order = np.zeros(after.shape[:2], np.uint64)
    for k in range(4):
        order = order << np.uint64(16) | after[:, :, k] >> np.uint64(48)
    return bucket, order


def _lists(values: np.ndarray, present: np.ndarray) -> pa.Array:
    """A list column with ``values``' rows where ``present``, else null."""
    offsets = np.concatenate(([0], np.cumsum(np.where(present, values.shape[1], 0))))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                    pa.array(values.view(np.int64).ravel()))


def joining_links(labels: np.ndarray, sides: np.ndarray, sets: list[np.ndarray],
                  similarity_percent: int) -> list[tuple[int, int]]:
    """Places of similar sets whose links join all labels that any links
    between them join. With two sides, only sets of different ones are
    compared."""
    sizes = np.array([len(s) for s in sets])
    first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    values, at = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(values), bool)
    labels, out = labels.copy(), []
    across = sides.min() != sides.max()
    for k in range(len(sets) - 1):
        after = slice(k + 1, None)
        # Sets of too different sizes cannot be similar.
        open_ = (labels[after] != labels[k]) \
            & (100 * np.minimum(sizes[after], sizes[k]) >= similarity_percent * np.maximum(sizes[after], sizes[k]))
        if across:
            open_ &= sides[after] != sides[k]
        if not open_.any():
            continue
        own = at[first[k]:first[k] + sizes[k]]
        held[own] = True
        both = np.add.reduceat(held[at[first[k + 1]:]], first[after] - first[k + 1], dtype=np.int64)
        held[own] = False
        alike = open_ & (100 * both >= similarity_percent * (sizes[after] + sizes[k] - both))
        for other in (np.flatnonzero(alike) + k + 1).tolist():
            if labels[other] != labels[k]:
                out.append((k, other))
                labels[labels == labels[other]] = labels[k]
    return out


def near_duplicates(docs: DataFrame, similarity_percent: int = 75, shingle: int = 5,
                    text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id``
    and ``kept``.

    Documents are linked when their sets of ``shingle``-word runs (A-Z
    lower-cased) have a Jaccard similarity of at least
    ``similarity_percent``. ``component_id`` is the smallest id reachable
    over links, the document's own included; ``kept`` marks that document.
    With fewer words the whole sequence is one shingle; null texts and
    texts without words have none and link with nothing. A null id has a
    null component and is kept. Rows that repeat an id are one document in
    links; each is marked alike.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sets = shingle_sets(lower_ascii(part.data), part.bounds, shingle)
                sizes = np.array([len(s) for s in sets])
                some = sizes > 0
                key = np.zeros((len(sets), 2), np.uint64)
                buckets = orders = np.zeros((0, BANDS), np.uint64)
                if some.any():
                    filled = [s for s in sets if len(s)]
                    first = np.concatenate(([0], np.cumsum(sizes[some])[:-1]))
                    every = np.concatenate(filled)
                    key[some, 0] = np.add.reduceat(mixed(every), first)
                    key[some, 1] = np.add.reduceat(mixed(every ^ np.uint64(0x5BD1E995)), first)
                    buckets, orders = band_values(filled)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, len(sets)),
                     pa.array(sizes.astype(np.int64)), pa.array(key[:, 0].view(np.int64)),
                     pa.array(key[:, 1].view(np.int64)), _lists(buckets, some),
                     _lists(orders, some)],
                    ["id", "n_shingles", "set_a", "set_b", "buckets", "orders"])

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").fill_null(0).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array(in_filter(wanted, ids)))
            for part in text_slices(batch.column("text")):
                sets = shingle_sets(lower_ascii(part.data), part.bounds, shingle)
                offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, len(sets)),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                              pa.array(np.concatenate(sets).view(np.int64)))],
                    ["id", "shingles"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by bucket and pair of parts.
        key, held = None, []

        def links() -> pa.RecordBatch:
            nodes, labels, sides = (np.concatenate([h[c] for h in held]) for c in range(3))
            found = joining_links(labels, sides, [s for h in held for s in h[3]], similarity_percent)
            one, two = np.array(found, np.int64).reshape(-1, 2).T
            return pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(nodes[one], nodes[two])), pa.array(np.maximum(nodes[one], nodes[two]))],
                ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "low", "high")], 1)
            nodes, labels, sides = (batch.column(c).to_numpy() for c in ("node", "component", "part"))
            shingles_ = batch.column("shingles")
            edges, values = shingles_.offsets.to_numpy(), shingles_.values.to_numpy()
            turns = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *turns.tolist()], [*turns.tolist(), len(keys)]):
                if held and tuple(keys[a]) != key:
                    yield links()
                    held = []
                key = tuple(keys[a])
                held.append((nodes[a:b], labels[a:b], sides[a:b],
                             [values[edges[k]:edges[k + 1]] for k in range(a, b)]))
        if held:
            yield links()

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = written(texts.mapInArrow(
        sketch, "id long, n_shingles long, set_a long, set_b long, buckets array<long>, "
                "orders array<long>"), "neardup-sketches")
    # One document stands for all with the same set.
    classes = (sketches.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b")
               .agg(F.min(F.struct("id", "n_shingles", "buckets", "orders")).alias("first")))
    in_bucket = Window.partitionBy("bucket")
    members = written(
        classes.select(F.col("first.id").alias("node"), "first.n_shingles",
                       F.explode(F.arrays_zip("first.buckets", "first.orders")).alias("band"))
        .select("node", "n_shingles", F.col("band.buckets").alias("bucket"), F.col("band.orders").alias("order"))
        .withColumn("size", F.count("*").over(in_bucket))
        .withColumn("least", F.min("node").over(in_bucket))
        .where("size > 1").drop("size"), "neardup-members")
    wanted = key_filter(members, "node")
    shingles = written(texts.mapInArrow(sets_of, "id long, shingles array<long>")
                       .join(members.select(F.col("node").alias("id")).distinct(), "id", "left_semi"),
                       "neardup-shingles")

    def neighbours(rows: DataFrame, turn: int, *columns: str) -> DataFrame:
        """``columns`` of the member before each one in its bucket."""
        bits = 16 * turn
        order = F.shiftleft("order", bits).bitwiseOR(F.shiftrightunsigned("order", 64 - bits)) \
            if bits else F.col("order")
        side = Window.partitionBy("bucket").orderBy(order, "node")
        return rows.withColumns({f"{c}_before": F.lag(c).over(side) for c in columns}) \
            .where("node_before is not null")

    def pairs(left: str, rows: DataFrame) -> DataFrame:
        return rows.select(F.least(left, "node").alias("a"), F.greatest(left, "node").alias("b")) \
            .where("a <> b")

    tested: list[DataFrame] = []

    def confirmed(candidates: DataFrame) -> DataFrame:
        # No pair is compared twice, and only sets that some pair asks for
        # are shuffled. The pairs are written, so that Spark knows whether
        # they are few.
        candidates = candidates.distinct()
        for before in tested:
            candidates = candidates.join(before, ["a", "b"], "left_anti")
        candidates = written(candidates, "neardup-pairs")
        tested.append(candidates)
        asked = candidates.select(F.explode(F.array("a", "b")).alias("id"))
        sets = shingles.join(asked, "id", "left_semi")
        one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
        two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
        both = F.size(F.array_intersect("x", "y"))
        return written(candidates.join(one, "a").join(two, "b")
                       .where(100 * both >= similarity_percent * (F.size("x") + F.size("y") - both))
                       .select("a", "b"), "neardup-links")

    found = components(confirmed(pairs("least", members)))
    turn = quiet = 0
    while quiet < 2:
        # Components only grow, so a bucket with one is done with.
        placed = members.join(found, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        open_ = written(placed.withColumn("low", F.min("component").over(in_bucket))
                        .withColumn("high", F.max("component").over(in_bucket))
                        .where("low <> high").drop("low", "high"), "neardup-open")
        members = open_.drop("component")
        more = confirmed(pairs("node_before", neighbours(
            open_, turn % ORDERS, "node", "component").where("component <> component_before")))
        turn += 1
        if more.isEmpty():
            quiet += 1
            continue
        quiet = 0
        found = components(more.unionByName(
            found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    # Two members of a bucket have met above; equal buckets need one look.
    rest = (open_.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).where("n > 2")
        .groupBy("n", "total", "x", "y").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("total") / PART_SHINGLES).cast("int").alias("parts")))
    sides = (open_.join(rest, "bucket")
             .withColumn("part", F.expr("int(pmod(xxhash64(node), parts))"))
             .withColumn("peer", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("bucket", "node", "component", "part", F.least("part", "peer").alias("low"),
                     F.greatest("part", "peer").alias("high")))
    more = written(sides.join(shingles.withColumnRenamed("id", "node"), "node")
                   .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                   .mapInArrow(compared, "a long, b long").distinct(), "neardup-links")
    if not more.isEmpty():
        found = components(more.unionByName(
            found.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    of_class = (classes.select("set_a", "set_b", F.col("first.id").alias("node"))
                .join(found, "node", "left")
                .select("set_a", "set_b", F.coalesce("component", "node").alias("component_id")))
    marked = (sketches.select("id", "n_shingles", "set_a", "set_b")
              .join(of_class, ["set_a", "set_b"], "left")
              .select("id", "n_shingles", F.when(F.col("id").isNotNull(),
                                                 F.coalesce("component_id", "id")).alias("component_id")))
    return marked.withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))) \
        .withColumnRenamed("id", id_column)
