"""Web archives: writing pages as WARC records and reading them back.

Archives are text tables whose rows are records, so Spark's own writer and
reader do the file work. HTTP bodies are chunked, and large blocks are
split into segments: a first record and continuation records that name it.
Reading groups segments by their origin, orders them by number, checks the
total length and undoes the chunks.

The reader splits files at the version line. The writer starts a new chunk
inside any body text that looks like one, so none is ever met there.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.llm.stored import written

VERSION = b"WARC/1.1"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" \
        b"Transfer-Encoding: chunked\r\n\r\n"
_RECORD = ("record_id string, kind string, uri string, refers_to string, origin_id string, "
           "number int, total long, digest string, payload_bytes long, body binary, complete boolean")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """``payload`` in HTTP chunks of at most ``size`` bytes."""
    out = []
    for part in re.split(rb"(?<=WARC)(?=/1\.1)", payload):
        for at in range(0, len(part), size):
            piece = part[at:at + size]
            out.append(b"%x\r\n%b\r\n" % (len(piece), piece))
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if its framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size < 0:
            return None
        if size == 0:
            return b"".join(out)
        at = end + 2
        if body[at + size:at + size + 2] != b"\r\n":
            return None
        out.append(body[at:at + size])
        at += size + 2


def http_payload(block: bytes) -> bytes | None:
    """The payload of an HTTP response, whether chunked or not."""
    head, found, body = block.partition(b"\r\n\r\n")
    if not found:
        return None
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked", head) else body


def records_of(name: str, uri: str, date: str, payload: bytes, refers_to: str | None,
               segment: int, chunk: int) -> Iterator[bytes]:
    """The records of a page, without the blank lines that end each.
    ``name`` is the page's own within all archives."""
    def record(headers: list[tuple[str, object]], block: bytes) -> bytes:
        lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers),
                 b"Content-Length: %d" % len(block)]
        return b"\r\n".join(lines) + b"\r\n\r\n" + block

    common = [("WARC-Date", date), ("WARC-Target-URI", uri)]
    own = [("WARC-Record-ID", f"<urn:page:{name}>"), *common,
           ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"), ("Payload-Length", len(payload))]
    if refers_to is not None:
        yield record([("WARC-Type", "revisit"), *own, ("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                      ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")],
                     b"")
        return
    block = _HTTP + chunked(payload, chunk)
    own += [("Content-Type", "application/http; msgtype=response")]
    parts = [block[at:at + segment] for at in range(0, len(block), segment)]
    yield record([("WARC-Type", "response"), *own, *[("WARC-Segment-Number", 1)] * (len(parts) > 1)],
                 parts[0])
    for n, part in enumerate(parts[1:], 2):
        yield record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:page:{name}:{n}>"),
                      *common, ("WARC-Segment-Origin-ID", f"<urn:page:{name}>"),
                      ("WARC-Segment-Number", n),
                      *[("WARC-Segment-Total-Length", len(block))] * (n == len(parts))], part)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0,
                   segment: int = 64 << 10, chunk: int = 16 << 10) -> None:
    """Writes ``page_id, url, html`` as compressed archives under ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the
    one with the smallest id is stored; others become revisit records that
    refer to it. Null html is an empty payload, a null url an empty one.
    Rows that repeat the smallest id are stored each; a row with a null id
    is stored too and never referred to. Record ids are
    ``<urn:page:ID:ROW>``, where the row number tells rows of one page id
    apart. White space and control characters of a url are percent-encoded.
    """
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for name, url, html, first in zip(*(batch.column(c) for c in (
                    "name", "url", "html", "first"))):
                uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url.as_py() or "")
                for record in records_of(name.as_py(), uri, date, html.as_py() or b"",
                                         first.as_py(), segment, chunk):
                    out.append(record)
                    size += len(record)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    # Written, so that a row has the same number wherever it is read.
    rows = written(pages.select("page_id", "url", F.col("html").cast("binary").alias("html"),
                                F.monotonically_increasing_id().alias("row")), "webarchive")
    name = F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("None")), "row")
    payload = F.coalesce("html", F.lit(b""))
    keys = rows.where("page_id is not null").where(F.length(payload) >= least_revisit_bytes) \
        .select("page_id", "row", name.alias("name"), F.sha1(payload).alias("digest"))
    firsts = keys.groupBy("digest").agg(F.min(F.struct("page_id", "row", "name")).alias("least"),
                                        F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = written(keys.join(firsts, "digest").where("page_id <> least.page_id")
                       .select("row", F.col("least.name").alias("first")), "webarchive")
    (rows.join(revisits, "row", "left").select(name.alias("name"), "url", "html", "first")
     .mapInArrow(records, "record binary")
     .select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per response and revisit record: ``record_id, kind, uri,
    refers_to, digest, payload_bytes, payload, complete``.

    ``digest`` and ``payload_bytes`` are measured on a response's payload
    and taken from the headers of a revisit, which has none. ``complete``
    is false, and the payload null, when a segment is missing, a length is
    wrong, chunks are broken or the digest differs from the header.
    """
    def parse(segments: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for value in batch.column("value"):
                    head, found, block = value.as_py().partition(b"\r\n\r\n")
                    if not found or (b"WARC-Segment-Number:" in head) != segments:
                        continue
                    fields = {k.strip().lower(): v.strip() for k, _, v in (
                        line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
                    size = int(fields.get("content-length", -1))
                    whole = len(block) >= size >= 0
                    block, digest = block[:size], fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    length = fields.get("payload-length")
                    if not segments and fields.get("warc-type") == "response":
                        block, length, whole = checked(block if whole else None, digest)
                    out.append({
                        "record_id": fields.get("warc-record-id"), "kind": fields.get("warc-type"),
                        "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                        "origin_id": fields.get("warc-segment-origin-id", fields.get("warc-record-id")),
                        "number": int(fields.get("warc-segment-number", 1)),
                        "total": int(fields["warc-segment-total-length"])
                        if "warc-segment-total-length" in fields else None,
                        "digest": digest, "payload_bytes": None if length is None else int(length),
                        "body": block, "complete": whole})
                yield from pa.Table.from_pylist(out, schema).to_batches()
        return run

    def checked(block: bytes | None, digest: str) -> tuple[bytes | None, int | None, bool]:
        payload = None if block is None else http_payload(block)
        if payload is None or digest and digest_of(payload) != digest:
            return None, None, False
        return payload, len(payload), True

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                parts = [p["body"] for p in row.pop("parts")]
                numbers, total = row.pop("numbers"), row.pop("total")
                block = b"".join(parts)
                whole = numbers == list(range(1, len(parts) + 1)) and len(block) == total \
                    and row["complete"]
                row["body"], row["payload_bytes"], row["complete"] = checked(
                    block if whole else None, row["digest"])
                out.append(row)
            yield from pa.Table.from_pylist(out, final).to_batches()

    schema = pa.schema([(n, t) for n, t in (
        ("record_id", pa.string()), ("kind", pa.string()), ("uri", pa.string()),
        ("refers_to", pa.string()), ("origin_id", pa.string()), ("number", pa.int32()),
        ("total", pa.int64()), ("digest", pa.string()), ("payload_bytes", pa.int64()),
        ("body", pa.binary()), ("complete", pa.bool_()))])
    columns = ["record_id", "kind", "uri", "refers_to", "digest", "payload_bytes", "body", "complete"]
    final = pa.schema([schema.field(c) for c in columns])

    rows = spark.read.option("lineSep", VERSION.decode() + "\r\n").text(path) \
        .select(F.col("value").cast("binary").alias("value"))
    whole = rows.mapInArrow(parse(False), _RECORD).where("kind in ('response', 'revisit')")
    # Segments of one record: as many as its size asks for.
    parts = F.array_sort(F.collect_list(F.struct("number", "body")))
    split = (rows.mapInArrow(parse(True), _RECORD).groupBy("origin_id").agg(
        F.max(F.when(F.col("number") == 1, F.struct("record_id", "kind", "uri", "refers_to", "digest")))
        .alias("head"), parts.alias("parts"), F.max("total").alias("total"),
        F.min("complete").alias("complete"))
        .select(F.col("origin_id").alias("record_id"), "head.kind", "head.uri", "head.refers_to",
                F.coalesce("head.digest", F.lit("")).alias("digest"), "complete", "total", "parts",
                F.col("parts.number").alias("numbers"))
        .mapInArrow(joined, ", ".join(c for c in _RECORD.split(", ") if c.split()[0] in columns)))
    return whole.select(*columns).unionByName(split).withColumnRenamed("body", "payload")
