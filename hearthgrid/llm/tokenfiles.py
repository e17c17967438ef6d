"""Token ids of a corpus in compact files, and back.

Ids are stored in a canonical Huffman code whose lengths follow from the
counts of all ids in the corpus and are limited, so that a table decodes a
code in one step. Files are Parquet. A row is a block of whole documents in
the order of their ids and can be read without any other. Besides its bits it
holds the bit offset of every ``SPACING``-th id of each document; decoding
starts at all these checkpoints at once and advances side by side.

A store is a folder with ``code`` (the length of each id's code) and
``blocks``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthgrid.llm.packing import Encoder
from hearthgrid.llm.stored import written
from hearthgrid.llm.words import text_slices

#: Most bits of a code; enough for vocabularies of 2^18 ids.
LONGEST = 18
#: Ids between two checkpoints.
SPACING = 256
#: A block ends with the document that fills it to this many ids.
BLOCK_IDS = 1 << 18


class FileEncoder(Encoder):
    """Token ids by a tokenizer file of byte-level BPE."""

    MOST = 1_000_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are parallel already
        from tokenizers import Tokenizer

        self.coder = Tokenizer.from_file(path)
        added = {t.content for t in self.coder.get_added_tokens_decoder().values()}
        vocabulary = self.coder.get_vocab(with_added_tokens=True)
        # Each character of a token stands for one byte.
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token.encode()) if token in added else len(token)
        self.forget()

    def ids(self, text: str) -> list[int]:
        return self.coder.encode_batch_fast([text], add_special_tokens=False)[0].ids


class WorkerEncoder:
    """An encoder that each worker process makes for itself. Broadcast, it
    serves all tasks of the process with what it has learned."""

    def __init__(self, path: str):
        self.path, self.encoder = path, None

    def get(self) -> FileEncoder:
        if self.encoder is None:
            self.encoder = FileEncoder(self.path)
        return self.encoder


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the codes that store ids with these counts in the fewest
    bits, none longer than ``longest``; 0 for ids that never occur.

    Packages of pairs are merged with the single ids once per bit. In the
    last merge the cheapest ``2 n - 2`` items are taken, and in each one
    before it the items that the packages taken consist of. An id's code has
    one bit for each time it is taken.
    """
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    single = counts[used].astype(np.int64)
    weights, merges = single, []
    for _ in range(longest - 1):
        pairs = weights[:len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        weights = np.concatenate((single, pairs))
        order = np.argsort(weights, kind="stable")
        merges.append(order < len(single))  # which items are single ids
        weights = weights[order]
    taken = 2 * len(used) - 2
    for is_id in reversed(merges):
        ids = int(is_id[:taken].sum())
        lengths[used[:ids]] += 1
        taken = 2 * (taken - ids)
    lengths[used[:taken]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in the order of length and id, each the one before plus one, as
    the first bits of 64."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    share = 1 << (LONGEST - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.uint64)
    # Left-aligned, a code starts where those before it end.
    codes[order] = (np.cumsum(share) - share).astype(np.uint64) << np.uint64(64 - LONGEST)
    return codes


def packed_bits(codes: np.ndarray, sizes: np.ndarray, firsts: np.ndarray) -> tuple[bytes, np.ndarray]:
    """(left-aligned codes one after the other as bytes, bit offset of each).
    Texts, which start with the codes numbered ``firsts``, start at whole
    bytes."""
    starts = np.cumsum(sizes, dtype=np.int64)
    end = int(starts[-1]) if len(codes) else 0
    starts -= sizes
    padding = -np.diff(np.append(starts[firsts], end)) % 8
    starts += np.repeat(np.cumsum(padding) - padding, np.diff(np.append(firsts, len(codes))))
    total = end + int(padding.sum())
    words = np.zeros((total >> 6) + 2, np.uint64)
    if len(codes):
        word, at = starts >> 6, (starts & 63).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.add.reduceat(codes >> at, first)
        over = np.flatnonzero(at + sizes > 64)  # at most one code leaves each word
        words[word[over] + 1] += codes[over] << (np.uint64(64) - at[over])
    return words.astype(">u8").tobytes()[:total // 8], starts


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, code length) for every value of the next ``LONGEST`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    share = 1 << (LONGEST - lengths[order].astype(np.int64))
    ids, sizes = np.zeros(1 << LONGEST, np.uint32), np.ones(1 << LONGEST, np.int64)
    ids[:share.sum()] = np.repeat(order, share)
    sizes[:share.sum()] = np.repeat(lengths[order], share)
    return ids, sizes


def decoded(bits: bytes, checkpoints: np.ndarray, sizes: np.ndarray,
            table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ids of a block whose texts have ``sizes`` ids."""
    raw = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    # Each checkpoint serves SPACING ids, a text's last one those left.
    each = -(-sizes // SPACING)
    lengths = np.full(each.sum(), SPACING)
    lengths[np.cumsum(each) - 1] = sizes - (each - 1) * SPACING
    at, last = checkpoints.astype(np.int64), len(window) - 1
    out = np.zeros((int(lengths.max(initial=0)), len(at)), np.uint32)
    for step in range(len(out)):
        # What a checkpoint reads past its last id is cut off below.
        value = (window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> (32 - LONGEST)
        out[step] = table[0][value]
        at += table[1][value]
    return out.T[np.arange(len(out)) < lengths[:, None]]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, text: str = "text",
                 id_column: str = "doc_id") -> None:
    """Writes the token ids of every text, each followed by ``end_id``, in
    ascending order of the documents' ids.

    ``tokenizer`` is a tokenizer file that every executor finds under this
    path. Null and empty texts are ``end_id`` alone. Null ids come first;
    rows that share an id follow one another in the order in which they are
    read. An empty table makes a store without documents.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.get()
        for batch in batches:
            for part in text_slices(batch.column("text")):
                ids, counts = encoder.encode(part.data, part.bounds)
                ends = np.cumsum(counts)
                whole = np.insert(ids, ends, end_id).astype("<u4" if len(encoder.widths) > 1 << 16 else "<u2")
                cuts = (np.append(0, ends + np.arange(1, len(ends) + 1)) * whole.itemsize).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, len(counts)),
                     batch.column("row").slice(part.first, len(counts)), binary_column(whole.tobytes(), cuts),
                     pa.array([whole.itemsize] * len(counts), pa.int32())], ["id", "row", "ids", "width"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, _, _ in stored_ids(batch):
                seen = np.bincount(ids, minlength=len(total))
                seen[:len(total)] += total
                total = seen
        yield pa.RecordBatch.from_pydict({"token": np.flatnonzero(total), "n": total[total > 0]})

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, firsts, row in stored_ids(batch):
                bits, starts = packed_bits(codes[ids], lengths[ids], firsts)
                sizes = np.diff(np.append(firsts, len(ids)))
                # Every SPACING-th id of each text, counted from its own start.
                each = -(-sizes // SPACING)
                ends = np.cumsum(each)
                nth = np.arange(ends[-1]) - np.repeat(ends - each, each)
                own = starts[np.repeat(firsts, each) + nth * SPACING] - np.repeat(starts[firsts], each)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(sizes)), batch.column("row").slice(row, len(sizes)),
                     pa.array(sizes),
                     binary_column(own.astype("<i8").tobytes(), np.append(0, ends) * 8),
                     binary_column(bits, np.append(starts[firsts] // 8, len(bits)))],
                    ["id", "row", "size", "checkpoints", "bits"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, n, size = TaskContext.get().partitionId(), 0, 0, 0
        held: list[dict] = []  # documents that await a full block

        def closed() -> pa.RecordBatch:
            at = np.cumsum([0] + [len(d["bits"]) for d in held]) * 8
            marks = b"".join((np.frombuffer(d["checkpoints"], "<i8") + a).tobytes() for d, a in zip(held, at))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([n], pa.int64()), pa.array([start], pa.int64()),
                pa.array([size], pa.int64()), pa.array([[d["id"] for d in held]], pa.list_(id_type)),
                pa.array([[d["size"] for d in held]], pa.list_(pa.int64())), pa.array([marks]),
                pa.array([b"".join(d["bits"] for d in held)])], [c.split()[0] for c in layout.split(", ")])

        for batch in batches:
            id_type = batch.column("id").type
            for doc in batch.to_pylist():
                held.append(doc)
                size += doc["size"]
                if size >= BLOCK_IDS:
                    yield closed()
                    start, n, size, held = start + size, n + 1, 0, []
        if held:
            yield closed()

    kind = docs.schema[id_column].dataType.simpleString()
    layout = (f"part int, block long, start long, n_ids long, docs array<{kind}>, sizes array<long>, "
              "checkpoints binary, bits binary")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(WorkerEncoder(tokenizer))
    stored = written(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"),
                                 F.monotonically_increasing_id().alias("row"))
                     .mapInArrow(encode, f"id {kind}, row long, ids binary, width int"), "tokens")
    counts = (stored.select("ids", "width").mapInArrow(count, "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).toArrow())  # a row per id of the vocabulary
    totals = np.bincount(counts["token"].to_numpy(), counts["n"].to_numpy()).astype(np.int64)
    lengths = code_lengths(totals)
    codes = canonical_codes(lengths)
    spark.range(1).select(F.unhex(F.lit(lengths.tobytes().hex())).alias("lengths")) \
        .write.parquet(f"{path}/code")
    (stored.repartitionByRange("id", "row").sortWithinPartitions("id", "row")
     .mapInArrow(lambda batches: blocks(code(batches)), layout).write.parquet(f"{path}/blocks"))


def binary_column(data: bytes, cuts: np.ndarray) -> pa.Array:
    """``data`` cut into rows."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer(cuts.astype(np.int32).tobytes()), pa.py_buffer(data)])


def stored_ids(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(ids, number of each row's first id, number of the first row) of some
    rows at a time."""
    if len(batch):
        width = batch.column("width")[0].as_py()
        for part in text_slices(batch.column("ids")):
            yield part.data.view(f"<u{width}"), part.bounds[:-1] // width, part.first


def read_tokens(spark: SparkSession, path: str, keep_ids: bool = False,
                id_column: str = "doc_id") -> DataFrame:
    """One row per document of a store: its id, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` and, with
    ``keep_ids``, the ``ids`` as little-endian 32-bit numbers."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").head().lengths, np.uint8)
    stored = spark.read.parquet(f"{path}/blocks")
    # Blocks know their place within a file. One row per file tells how many
    # ids come before it.
    files = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = files.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    id_type = stored.schema["docs"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                sizes = block["sizes"].values.to_numpy()
                ids = decoded(block["bits"].as_py(), np.frombuffer(block["checkpoints"].as_py(), "<i8"),
                              sizes, table).astype("<u4")
                stops = np.cumsum(sizes)
                raw = [ids[a:b].tobytes() for a, b in zip((stops - sizes).tolist(), stops.tolist())]
                out = {"id": block["docs"].values, "part": pa.array([block["part"].as_py()] * len(raw), pa.int32()),
                       "start": pa.array(stops - sizes + block["start"].as_py()), "n_tokens": pa.array(sizes),
                       "ids_crc32": pa.array([zlib.crc32(r) for r in raw], pa.int64())}
                if keep_ids:
                    out["ids"] = pa.array(raw, pa.binary())
                yield pa.RecordBatch.from_arrays(list(out.values()), list(out))

    found = stored.mapInArrow(documents, f"id {id_type}, part int, start long, n_tokens long, "
                                         f"ids_crc32 long{', ids binary' * keep_ids}")
    return (found.join(ahead, "part").withColumn("start", F.col("start") + F.col("ahead"))
            .drop("part", "ahead").withColumnRenamed("id", id_column))
