"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts
anywhere else, in the same text or another, is removed. All of it is
judged on the texts as given.

1. *Blocks.* Each window of ``length`` bytes is assigned to the smallest
   ``ANCHOR``-byte gram inside it. Equal windows hold equal grams, so
   windows that could be equal share an anchor. Neighbouring windows with
   the same anchor form a block of at most ``length - ANCHOR + 1`` windows.
2. *Whole blocks.* Blocks are shuffled as hashes by anchor. A block found
   twice is repeated as a whole; an anchor found once needs no more work.
3. *Suffix arrays.* Anchors met by differing blocks, as at the ends of a
   shared passage, need the bytes. Their blocks go to shards by anchor.
   Each shard ranks its suffixes by prefix doubling that refines only
   unsorted groups and stops at ``length`` bytes, where equal ranks mean
   equal windows. An anchor with more bytes than a shard may hold is split
   into parts; every pair of parts meets in one shard, which looks up one
   part's windows in the other's suffix array by binary search.
4. *Cut.* The found spans join their texts, which lose the covered bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.llm.stored import in_filter, key_filter, row_key, written
from hearthgrid.llm.words import _BASE, _BASE_INVERSE, _BYTE_VALUES, mixed, text_slices

#: Bytes of the grams that windows are grouped by.
ANCHOR = 50
#: Most bytes of one anchor's blocks in a part.
PART_BYTES = 16 << 20
#: Bytes after which a shard ends with its last anchor.
SHARD_BYTES = 2 << 20
_SLICE = 512 << 10

_BLOCKS = "doc long, start long, windows int, anchor long, block long, known boolean"
_SPANS = "doc long, start long, stop long"


def find_blocks(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(start, windows, anchor hash, block hash) of the blocks of windows
    in neighbouring texts; starts count from the first text's first byte."""
    n = len(data)
    if n < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    powers = np.full(n, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    back = np.full(n, _BASE_INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers, out=sums[1:])
    grams = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * back[:n - ANCHOR + 1])

    # Smallest gram of each window, the leftmost of equals, with its place.
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, size = length - ANCHOR + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])

    # Windows that lie in one text.
    steps = np.zeros(n + 1, np.int64)
    first, last = bounds[:-1], bounds[1:] - length + 1
    long_enough = last > first
    np.add.at(steps, first[long_enough], 1)
    np.add.at(steps, last[long_enough], -1)
    inside = np.cumsum(steps)[:len(least)] > 0

    begins = np.ones(len(least), bool)
    begins[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    begins[first[first < len(least)]] = True
    starts = np.flatnonzero(begins & inside)
    stops = np.flatnonzero(np.append(begins[1:] | ~inside[1:], True) & inside) + 1
    anchors = grams[(least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    blocks = mixed((sums[stops + length - 1] - sums[starts]) * back[starts]
                   + (stops - starts).astype(np.uint64))
    return starts, stops - starts, anchors, blocks


def suffix_ranks(data: np.ndarray, room: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``depth`` bytes.

    ``room`` holds how many bytes follow each position in its own piece.
    Ranks of positions with ``depth`` bytes or more are final: equal ranks
    mean equal strings, and a smaller rank a smaller string.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k:k + n]
    order = np.argsort(key)
    fresh = np.ones(n, bool)
    sorted_key = key[order]
    fresh[1:] = sorted_key[1:] != sorted_key[:-1]
    heads = np.flatnonzero(fresh)
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    alone = fresh & np.append(fresh[1:], True)
    open_ = order[~alone]
    done = 8
    while done < depth and len(open_):
        step = min(done, depth - done)
        open_ = open_[room[open_] >= done + step]
        # Group heads fit 32 bits: a shard is far below 4 GiB.
        both = rank[open_] << 32 | rank[open_ + step]
        order = np.argsort(both)
        open_, both = open_[order], both[order]
        group = both >> 32
        fresh = np.ones(len(open_), bool)
        fresh[1:] = both[1:] != both[:-1]
        top = np.ones(len(open_), bool)
        top[1:] = group[1:] != group[:-1]
        at = np.arange(len(open_))
        inner = np.maximum.accumulate(np.where(fresh, at, 0))
        outer = np.maximum.accumulate(np.where(top, at, 0))
        rank[open_] = group + inner - outer
        open_ = open_[~(fresh & np.append(fresh[1:], True))]
        done += step
    return rank


def windows_below(text: np.ndarray, array: np.ndarray, other: np.ndarray, at: np.ndarray,
                  length: int) -> np.ndarray:
    """Binary search: whether the ``length``-byte string at each position
    ``at`` of ``other`` starts anywhere in ``array``, the sorted positions
    of ``text``'s windows."""
    if not len(array):
        return np.zeros(len(at), bool)
    found = np.zeros(len(at), bool)
    span = np.arange(length)
    for part in range(0, len(at), 8192):
        wanted = other[at[part:part + 8192, None] + span]
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(array))
        for _ in range(int(len(array)).bit_length()):
            middle = np.minimum((low + high) // 2, len(array) - 1)
            here = text[array[middle][:, None] + span]
            differs = here != wanted
            k = differs.argmax(1)
            row = np.arange(len(wanted))
            smaller = differs[row, k] & (here[row, k] < wanted[row, k])
            going = low < high
            low = np.where(going & smaller, middle + 1, low)
            high = np.where(going & ~smaller, middle, high)
        here = text[array[np.minimum(low, len(array) - 1)][:, None] + span]
        found[part:part + 8192] = (low < len(array)) & (here == wanted).all(1)
    return found


def _starts_of(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(room left in its piece, whether a window starts) of each byte."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    room = ends - np.arange(len(ends))
    return room, room >= length


def repeated_windows(pieces: list[bytes], sides: np.ndarray, length: int) -> list[np.ndarray]:
    """Offsets in each piece of the windows that occur more than once.

    Pieces of side 0 are compared with each other. If there are pieces of
    side 1 too, the two sides are only compared with one another.
    """
    sizes = np.array([len(p) for p in pieces], np.int64)
    first = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces), np.uint8)
    room, window = _starts_of(sizes, length)
    hit = np.zeros(len(data), bool)
    if not sides.any():
        places = np.flatnonzero(window)
        rank = suffix_ranks(data, room, length)[places]
        order = np.argsort(rank)
        same = rank[order][1:] == rank[order][:-1]
        hit[places[order[1:][same]]] = hit[places[order[:-1][same]]] = True
    else:
        side = np.repeat(sides, sizes)
        arrays, texts = [], []
        for s in (0, 1):
            mine = side == s
            own, at = data[mine], np.flatnonzero(window[mine])
            texts.append((own, at, np.flatnonzero(mine)))
            arrays.append(at[np.argsort(suffix_ranks(own, room[mine], length)[at], kind="stable")])
        for s in (0, 1):
            own, at, back = texts[s]
            hit[back[at[windows_below(texts[1 - s][0], arrays[1 - s], own, at, length)]]] = True
    at = np.flatnonzero(hit)
    cuts = np.searchsorted(at, np.append(first, len(data)))
    return [at[a:b] - f for a, b, f in zip(cuts[:-1], cuts[1:], first)]


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans as maximal runs; touching spans join."""
    if not len(starts):
        return starts, stops
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def repeated_spans(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """``doc, start, stop``: byte spans of the texts that are repeated.

    ``docs`` has ``doc``, a 64-bit key of the row, and the text. Spans of
    one text may overlap. Rows with the same key must hold the same text.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR} bytes")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc").to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(text), _SLICE):
                start, windows, anchor, block = find_blocks(part.data, part.bounds, length)
                row = np.searchsorted(part.bounds, start, "right") - 1
                doc, start = keys[part.first + row], start - part.bounds[row]
                # Of a block met again in this slice one goes on; the others
                # are known to be repeated and take a key that spreads them.
                order = np.lexsort((block, anchor))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (anchor[order[1:]] == anchor[order[:-1]]) & (
                    block[order[1:]] == block[order[:-1]])
                twice = again.copy()
                twice[order[:-1]] |= again[order[1:]]
                spread = mixed(doc.view(np.uint64) + start.astype(np.uint64))
                anchor = np.where(again, spread, anchor)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc), pa.array(start), pa.array(windows.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(block.view(np.int64)),
                     pa.array(twice)],
                    ["doc", "start", "windows", "anchor", "block", "known"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places = batch.column("text"), batch.column("places")
            out: list[tuple] = []
            for i in range(len(batch)):
                raw, doc = texts[i].as_py(), batch.column("doc")[i].as_py()
                for p in places[i].as_py():
                    out.append((doc, p["start"], p["anchor"], p["block"],
                                raw[p["start"]:p["start"] + p["windows"] + length - 1]))
                if len(out) > 20_000 or i == len(batch) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(
                            zip(*out) if out else [[]] * 5,
                            (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        ["doc", "start", "anchor", "block", "piece"])
                    out = []

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def flush(rows: list[dict]) -> pa.RecordBatch:
            doc, start, stop = [], [], []
            # Split anchors meet as pairs of parts; all others share a shard.
            whole = [r for r in rows if r["low"] == r["high"]]
            pairs: dict[tuple, list[dict]] = {}
            for r in rows:
                if r["low"] != r["high"]:
                    pairs.setdefault((r["anchor"], r["low"], r["high"]), []).append(r)
            for group in ([whole] if whole else []) + list(pairs.values()):
                sides = np.array([r["part"] != r["low"] for r in group], np.int64)
                if group is not whole and (sides.all() or not sides.any()):
                    continue
                for r, at in zip(group, repeated_windows([r["piece"] for r in group], sides,
                                                         length)):
                    a, b = merged(at, at + length)
                    doc.append(np.full(len(a), r["doc"]))
                    start.append(a + r["start"])
                    stop.append(b + r["start"])
            empty = [np.zeros(0, np.int64)]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c or empty)) for c in (doc, start, stop)],
                ["doc", "start", "stop"])

        # Rows come sorted by anchor and pair; a shard ends between groups.
        for batch in batches:
            for r in batch.to_pylist():
                if size > SHARD_BYTES and (r["anchor"], r["low"], r["high"]) != (
                        held[-1]["anchor"], held[-1]["low"], held[-1]["high"]):
                    yield flush(held)
                    held, size = [], 0
                held.append(r)
                size += len(r["piece"])
        if held:
            yield flush(held)

    by_anchor = Window.partitionBy("anchor").orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    by_block = Window.partitionBy("anchor", "block").orderBy("block")
    judged = (docs.select("doc", text).mapInArrow(blocks, _BLOCKS)
              .withColumn("mixed", F.min("block").over(by_anchor) != F.max("block").over(by_anchor))
              .withColumn("nth", F.row_number().over(by_block))
              .withColumn("more", F.lead("doc").over(by_block).isNotNull())
              .withColumn("whole", F.col("known") | (F.col("nth") > 1) | F.col("more"))
              .where("whole or mixed")
              .select("doc", "start", "windows", "whole",
                      F.when(F.col("mixed") & (F.col("nth") == 1), F.col("anchor")).alias("anchor"),
                      F.when(F.col("mixed") & (F.col("nth") == 1), F.col("block")).alias("block")))
    judged = written(judged, "substrings")

    compared = judged.where("anchor is not null")
    wanted = key_filter(compared, "doc")

    def only_wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(in_filter(wanted, keys)))

    places = compared.groupBy("doc").agg(
        F.collect_list(F.struct("start", "windows", "anchor", "block")).alias("places"))
    # A text may stand in several rows of one key; its blocks count once.
    texts = (docs.select("doc", F.col(text).cast("binary").alias("text"))
             .mapInArrow(only_wanted, "doc long, text binary"))
    # The number of parts of each anchor; all but huge groups have one.
    parts = (compared.groupBy("anchor")
             .agg(F.ceil(F.sum(F.col("windows") + length) / PART_BYTES).cast("int").alias("parts"))
             .where("parts > 1"))
    pieces = (texts.join(places, "doc").mapInArrow(
        cut, "doc long, start long, anchor long, block long, piece binary")
        .join(parts, "anchor", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.expr("int(pmod(block, parts))"))
        .withColumn("peer", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumn("low", F.least("part", "peer")).withColumn("high", F.greatest("part", "peer"))
        .drop("parts", "peer", "block"))
    found = (pieces.repartition("anchor", "low", "high")
             .sortWithinPartitions("anchor", "low", "high").mapInArrow(shards, _SPANS))
    return judged.where("whole").select(
        "doc", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop")
    ).unionByName(found)


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text",
                   id_column: str = "doc_id") -> DataFrame:
    """``docs`` with repeated strings cut out of their texts.

    Adds ``n_bytes`` (of the text in UTF-8), ``n_removed``, ``n_spans``
    (maximal removed runs), and ``kept`` (the remaining bytes, which may
    break inside a character). A null text counts as empty; texts shorter
    than ``length`` bytes stay whole; rows that repeat a text lose it in
    every copy. Other columns pass through unchanged.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, removed, runs, kept = [], [], [], []
            for raw, spans in zip(batch.column("_text"), batch.column("_spans")):
                raw = raw.as_py() or b""
                n_bytes.append(len(raw))
                if not spans.is_valid:
                    removed.append(0)
                    runs.append(0)
                    kept.append(raw)
                    continue
                both = spans.values.flatten()
                starts, stops = merged(*(x.to_numpy().astype(np.int64) for x in both))
                removed.append(int((stops - starts).sum()))
                runs.append(len(starts))
                edges = [0, *np.stack((starts, stops), 1).ravel().tolist(), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(n_bytes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(kept, pa.binary())],
                [*others, "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = docs.withColumn("_doc", row_key(id_column, text))
    spans = repeated_spans(keyed.select(F.col("_doc").alias("doc"), F.col(text).alias("text")),
                           length)
    spans = spans.groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_list(F.struct("start", "stop")).alias("_spans"))
    others = [c for c in docs.columns if c not in (text, "n_bytes", "n_removed", "n_spans", "kept")]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others),
                        "n_bytes long, n_removed long, n_spans long, kept binary"])
    return (keyed.join(spans, "_doc", "left")
            .select(*(F.col(f"`{c}`") for c in others), F.col(text).cast("binary").alias("_text"),
                    "_spans").mapInArrow(cut, schema))

