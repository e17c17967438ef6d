"""Packing of tokenised documents into sequences of fixed capacity.

Best-fit decreasing, done in bulk. Pieces are sorted into ranges by their
length, and gaps (the free ends of sequences) by their size. A sweep from
the longest length down hands all pieces of one length to the smallest
gaps that hold them, then to new sequences; pieces that would take the same
gap are told apart by their rank within the length. Gaps shrink and the
sweep goes on with the next length.

Pieces of equal length are interchangeable, and so are sequences with
equal gaps. So the sweep runs on counts, at most ``capacity`` of them
whatever the corpus holds, and yields rules "pieces of this length with
these ranks go to these sequences". Spark counts, ranks and places the
pieces themselves. The result is what best-fit decreasing yields one piece
at a time.
"""

from __future__ import annotations

import base64
import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.llm.stored import written
from hearthgrid.llm.words import byte_table, span_hashes, text_slices

_PIECES = ("id {id}, piece int, start long, length long, ids_crc32 long, "
           "ids binary, task int, nth long")


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their byte-level BPE tokens.

    Such tokens never span from a character that is not white space into
    a white space character, and a single white space character before
    another character looks at nothing behind it. So a text may be cut
    before each ASCII white space character that stands alone. Characters
    that start like a wider white space character count as white space.
    """
    n = len(data)
    white = byte_table(b"\x09\x0a\x0b\x0c\x0d\x20\x1c\x1d\x1e\x1f")[data]
    wide = np.isin(data, np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
    loose = white | wide
    for k in (1, 2):
        loose[k:] |= wide[:n - k]
    cut = np.zeros(n + 1, bool)
    cut[1:n - 1] = white[1:n - 1] & ~loose[:n - 2] & ~loose[2:]
    cut[bounds] = True
    return np.flatnonzero(cut[:n])


class Encoder:
    """Token ids of byte-level BPE, each distinct unit encoded once."""

    #: How the vocabulary splits text before it merges bytes.
    PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    #: Units kept; with more, the encoder starts over.
    MOST = 250_000

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        self.coder = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks,
                                       special_tokens=special)
        self.special = special
        self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in ranks.items():
            self.widths[i] = len(token)
        for token, i in special.items():
            self.widths[i] = len(token.encode())
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.offsets = self.sizes = np.zeros(0, np.int64)
        self.table = np.zeros(0, np.uint32)

    def ids(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return self.coder.encode(text, allowed_special="all")
        return self.coder.encode_ordinary(text)

    def learn(self, hashes: np.ndarray, units: list[bytes], plain: np.ndarray) -> None:
        """Encodes new units: plain ones, which start with a white space
        character and end with another, in one go."""
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        split = int(plain.sum())
        run = [units[i] for i in order[:split]]
        coded = np.array(self.ids(b"".join(run).decode()), np.uint32)
        ends = np.searchsorted(np.cumsum(self.widths[coded]), np.cumsum([len(u) for u in run])) + 1
        sizes = np.diff(np.concatenate(([0], ends))) if run else np.zeros(0, np.int64)
        rest = [self.ids(units[i].decode()) for i in order[split:]]
        sizes = np.concatenate((sizes, np.array([len(r) for r in rest], np.int64))).astype(np.int64)
        offsets = len(self.table) + np.cumsum(sizes) - sizes
        self.table = np.concatenate((self.table, coded, *(np.array(r, np.uint32) for r in rest)))
        every = np.concatenate((self.hashes, hashes[order]))
        by_hash = np.argsort(every)
        self.hashes = every[by_hash]
        self.offsets = np.concatenate((self.offsets, offsets))[by_hash]
        self.sizes = np.concatenate((self.sizes, sizes))[by_hash]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        if len(self.hashes) > self.MOST:
            self.forget()
        starts = unit_starts(data, bounds)
        stops = np.append(starts[1:], len(data))[:len(starts)]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        plain = ~edge[starts] & ~edge[stops]
        # Equal bytes are encoded alike in both roles; the role only says
        # which units may be joined.
        hashes = span_hashes(data, starts, stops) ^ plain.astype(np.uint64)
        distinct, first, unit = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != distinct) \
            if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            raw, first = data.tobytes(), first[new]
            self.learn(distinct[new], [raw[a:b] for a, b in zip(
                starts[first].tolist(), stops[first].tolist())], plain[first])
            at = np.searchsorted(self.hashes, distinct)
        at = at[unit]
        taken = self.sizes[at]
        ends = np.cumsum(taken)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.table[np.repeat(self.offsets[at] - (ends - taken), taken) + np.arange(total)]
        return ids, np.diff(np.concatenate(([0], ends))[np.searchsorted(starts, bounds)])


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: lines of a base64 token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}


def fit_counts(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over ``{length: number of pieces}``.

    Rules ``(length, first rank, pieces, first sequence, pieces in each
    sequence, offset)``: piece ``r`` of a rule goes to sequence
    ``first + r // each`` at ``offset + r % each * length``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences
    sizes: list[int] = []
    rules, used = [], 0

    def put(size: int, run: tuple[int, int]) -> None:
        if size:
            if size not in gaps:
                bisect.insort(sizes, size)
            gaps.setdefault(size, []).append(run)

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                size, first, n = capacity, used, -(-left // (capacity // length))
                used += n
            else:
                size = sizes[at]
                first, n = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            each = size // length
            full = min(n, left // each)
            if full:
                rules.append((length, rank, full * each, first, each, capacity - size))
                put(size - each * length, (first, full))
                rank, left = rank + full * each, left - full * each
            rest = n - full
            if rest and left:
                some = min(left, each - 1)
                rules.append((length, rank, some, first + full, each, capacity - size))
                put(size - some * length, (first + full, 1))
                rank, left, full, rest = rank + some, left - some, full + 1, rest - 1
            if rest:
                put(size, (first + full, rest))
    return rules


def pack(docs: DataFrame, ranks_file: str, special: dict[str, int] | None = None,
         capacity: int = 1024, end_id: int = 2, text: str = "text", id_column: str = "doc_id", keep_ids: bool = False) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and, with ``keep_ids``, the
    ``ids`` as little-endian 32-bit numbers.

    A document is its token ids and ``end_id``. Only documents longer than
    ``capacity`` are cut, into full pieces after a first one that may be
    shorter. Null and empty texts are documents of ``end_id`` alone.
    ``ranks_file`` holds a byte-level BPE vocabulary and must be found under
    that path on every executor; ``special`` names tokens that count as one
    id where their text occurs.
    """
    wanted = keep_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks_file), special or {})
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch.column("text"), 512 << 10):
                ids, counts = encoder.encode(part.data, part.bounds)
                at, out = 0, []
                for i, n in enumerate(counts.tolist()):
                    own = np.append(ids[at:at + n], np.uint32(end_id)).astype("<u4")
                    at, start, piece = at + n, 0, 0
                    stop = len(own) % capacity or capacity
                    while start < len(own):
                        raw = own[start:stop].tobytes()
                        size = stop - start
                        out.append((i + part.first, piece, start, size, zlib.crc32(raw),
                                    raw if wanted else None, task, int(seen[size])))
                        seen[size] += 1
                        start, stop, piece = stop, stop + capacity, piece + 1
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(columns[0])),
                     *(pa.array(c, t) for c, t in zip(
                         columns[1:], (pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                                       pa.binary(), pa.int32(), pa.int64())))],
                    ["id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"])

    cut = written(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
                  .mapInArrow(pieces, _PIECES.format(id=docs.schema[id_column].dataType.simpleString())),
                  "packing")
    # Rank of a piece among those of its length: the pieces of earlier
    # tasks, then its number within its own task.
    per_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    counts = {r["length"]: r["n"] for r in  # at most one row per length
              per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    by_length: dict[int, list[tuple]] = {}
    for rule in fit_counts(counts, capacity):
        by_length.setdefault(rule[0], []).append(rule[1:])
    tables = {k: np.array(v, np.int64).T for k, v in by_length.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for size in np.unique(length).tolist():
                mine = np.flatnonzero(length == size)
                first, _, start, each, at = tables[size]
                rule = np.searchsorted(first, rank[mine], "right") - 1
                nth = rank[mine] - first[rule]
                sequence[mine] = start[rule] + nth // each[rule]
                offset[mine] = at[rule] + nth % each[rule] * size
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in out), pa.array(sequence), pa.array(offset)],
                [*out, "sequence_id", "offset"])

    out = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    ranked = cut.join(ahead, ["length", "task"]).withColumn("rank", F.col("nth") + F.col("ahead"))
    kinds = {f.name: f.dataType.simpleString() for f in cut.schema}
    placed = ranked.select(*out, "rank").mapInArrow(
        place, ", ".join(f"{c} {kinds[c]}" for c in out) + ", sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_column)
