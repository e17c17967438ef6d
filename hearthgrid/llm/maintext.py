"""Main text of web pages.

1. *Streams.* The words of each page, menus and adverts included, form a
   token stream of its host.
2. *Repeated runs.* Suffix arrays find the runs of ``RUN`` words or more
   that pages of a host share. On a page without an article, runs that other
   pages hold outside articles are boilerplate. On every page, runs that most
   pages of the host hold are.
3. *Text.* Words covered by boilerplate go, and the unique runs stay. Markup
   then checks the outcome: text in menus, headers, footers, sidebars, forms,
   adverts, notices and reader comments goes even if it is unique, and of a
   marked article only whole blocks go, as articles may quote one another.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.stored import in_filter, key_filter, row_key, written
from hearthgrid.llm.substrings import merged, repeated_spans
from hearthgrid.llm.words import find_words, mixed, span_hashes, window_hashes

#: Words of the shortest run that counts as boilerplate when repeated.
RUN = 13
#: Words of the grams that runs are looked up by.
GRAM = 6
#: Share of a host's different pages that must hold a run for it to count as
#: boilerplate in articles too, and the fewest pages that can show it.
MOST, LEAST_PAGES = 0.75, 20

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|textarea|title|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    # One that ends itself holds nothing; one that never ends hides nothing.
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(?P<whole>template|svg|select|object)\b.*?</(?P=whole)\s*>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_SPACE = re.compile(r"[\x20\x09-\x0d]+")
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
#: Elements that hold no main text.
_ASIDE = frozenset("nav header footer aside form button dialog menu".split())
#: What a class, id or role calls such elements.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsbygoogle sponsored sponsor promo banner nav "
    "navigation navbar menu breadcrumb breadcrumbs sidebar footer header masthead comment comments "
    "disqus cookie cookies consent notice notices newsletter subscribe share sharing social related "
    "recommended popup modal contentinfo complementary search".split())
#: Parts that a name may add behind such a word: "ad-banner-top", "comment-list".
_PLACES = frozenset(
    "top bottom left right inner outer wrapper wrap container box block area section list item items "
    "widget slot unit bar button buttons link links form signup content body text holder panel zone "
    "thread respond posts articles stories".split())
#: First parts of names that describe a page: "has-sidebar", "no-comments".
_STATES = frozenset("has with without no not is hide".split())
#: Elements that no mark rules out, except an article that is a comment.
_NEVER_ASIDE = frozenset("html body main article".split())
#: Elements that do not end a block of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag may be left out -> start tags that end them.
_ENDED_BY = {
    "p": frozenset(
        "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
        "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search "
        "section summary table ul".split()),
    "li": frozenset(["li"]), **dict.fromkeys(("dt", "dd"), frozenset(["dt", "dd"])),
    **dict.fromkeys(("td", "th"), frozenset("td th tr tbody tfoot".split())),
    "tr": frozenset("tr tbody tfoot".split()),
    **dict.fromkeys(("thead", "tbody"), frozenset(["tbody", "tfoot"])),
}


#: Characters of html whose words are hashed at once.
_SLICE = 256 << 10


class Block(NamedTuple):
    text: str
    marked: bool  # inside an article or main element


def _end_omitted(inner: list[str], name: str) -> None:
    """Takes the elements off ``inner`` that a start tag ends."""
    for k in range(len(inner) - 1, -1, -1):
        if name in _ENDED_BY.get(inner[k], ()):
            del inner[k:]
        elif inner[k] not in ("p", "div", "address") and inner[k] not in _INLINE:
            break


def called(name: str) -> str | None:
    """The aside that a class, id or role names, if any: the last part of the
    name that is not just a place. "reader-comments" are comments, while
    "comments-open" and "has-sidebar" only describe a page."""
    parts = re.split("[-_]+", name.strip("-_"))
    while len(parts) > 1 and (parts[-1] in _PLACES or parts[-1].isdigit()):
        parts.pop()
    return parts[-1] if parts[-1] in _ASIDE_WORDS and parts[0] not in _STATES else None


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether a start tag opens an element without main text. An article's
    own header holds its headline and stays."""
    if name in _ASIDE:
        return not (in_article and name == "header")
    names = [n for key, value in _ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role")
             for n in value.strip("\"'").lower().split()] if attributes else []
    if name in _NEVER_ASIDE:
        return name == "article" and "comment" in names
    return any(word and not (in_article and word == "header") for word in map(called, names))


def read_page(page: str) -> tuple[list[Block], str]:
    """Blocks of a page in order, without those that markup rules out; if
    an article is marked, only its blocks. Then all other text."""
    out: list[Block] = []
    parts: list[str] = []
    others: list[str] = []
    articles = 0
    outer: dict[str, int] = {}  # open elements
    skipped: list[str] = []  # an element that is left out, and those open in it

    def close() -> None:
        text = _SPACE.sub(" ", "".join(parts)).strip(" ")
        parts.clear()
        if text:
            out.append(Block(text, articles > 0))

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            text = page[at:tag.start()]
            (others if skipped else parts).append(entities.unescape(text) if "&" in text else text)
        at = tag.end()
        name = tag["name"]
        if name is None:
            continue
        name, ends = name.lower(), bool(tag["end"])
        if skipped:
            if name not in _INLINE or name == "br":
                others.append(" ")
            if not ends:
                _end_omitted(skipped, name)
                if skipped:
                    if name not in _VOID and (name not in _INLINE or name == skipped[0]):
                        skipped.append(name)
                    continue
            elif name in skipped:
                while skipped.pop() != name:
                    pass
                continue
            elif outer.get(name, 0) > 0:  # the end of an element around it
                skipped.clear()
            else:
                continue
        if name in _INLINE and not tag["rest"]:
            if name == "br":
                parts.append(" ")
            continue
        if name not in _INLINE:
            close()
        elif name == "br":
            parts.append(" ")
        if not ends and name not in _VOID and is_aside(name, tag["rest"], articles > 0):
            skipped.append(name)
            others.append(" ")
            continue
        if name not in _INLINE and name not in _VOID:
            outer[name] = max(0, outer.get(name, 0) + (-1 if ends else 1))
        if name in ("article", "main"):
            articles = max(0, articles - 1) if ends else articles + 1
    text = page[at:]
    (others if skipped else parts).append(entities.unescape(text) if "&" in text else text)
    close()
    if not any(b.marked for b in out):
        return out, "".join(others)
    return [b for b in out if b.marked], "\n".join([*(b.text for b in out if not b.marked), "".join(others)])


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page that markup lets stay."""
    return read_page(page)[0]


class Streams(NamedTuple):
    """Words of neighbouring pages, and for each page:"""

    words: np.ndarray
    bounds: np.ndarray  # its first word, and one more
    doc: np.ndarray  # the same for pages of the same words and marks
    host: np.ndarray
    article: np.ndarray  # words in its marked article, which come first


def host_streams(hosts: list[int], pages: list[str]) -> Streams:
    """The words of pages as hashes that also depend on the host, so that
    only its own pages share strings of them. Words of the text that markup
    lets stay come first, then a mark of the page's own, then all others."""
    texts, marked = [], []
    for page in pages:
        blocks, others = read_page(page)
        texts += ["\n".join(b.text for b in blocks).encode("utf-8", "replace"), others.encode("utf-8", "replace")]
        marked.append(bool(blocks) and blocks[0].marked)
    host = np.array(hosts, np.int64).view(np.uint64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    found = find_words(data, np.append(0, np.cumsum([len(t) for t in texts])))
    hashes = mixed(span_hashes(data, found.starts, found.stops) ^ host[found.rows // 2])
    doc, words = np.zeros(len(pages), np.uint64), []
    firsts = found.firsts.tolist()
    for k, (a, b, c) in enumerate(zip(firsts[:-1:2], firsts[1::2], firsts[2::2])):
        digest = blake2b(hashes[a:c].tobytes() + b"%d %d %d" % (b - a, marked[k], host[k]), digest_size=8)
        doc[k] = int.from_bytes(digest.digest(), "little")
        words += [hashes[a:b], doc[k:k + 1], hashes[b:c]]
    return Streams(np.concatenate(words), found.firsts[::2] + np.arange(len(pages) + 1), doc.view(np.int64),
                   host.view(np.int64), np.diff(found.firsts)[::2] * marked)


def least_grams(streams: Streams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(page, place in it, smallest gram hash) of each run of ``RUN`` words.
    Equal runs have equal ones."""
    grams = window_hashes(streams.words, GRAM)
    n = max(0, len(streams.words) - RUN + 1)
    least = grams[:n].copy()
    for k in range(1, RUN - GRAM + 1):
        np.minimum(least, grams[k:k + n], out=least)
    page = np.repeat(np.arange(len(streams.doc)), np.diff(streams.bounds))[:n]
    inside = np.flatnonzero(np.arange(n) + RUN <= streams.bounds[page + 1])
    page = page[inside]
    return page, inside - streams.bounds[page], least[inside].view(np.int64)


def places(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Places in the whole stream of the words of its given parts."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def parts_of(words: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes]:
    """(first words, sizes, words) of the parts of a page's stream that the
    runs at the given places cover. A word found nowhere else ends each."""
    first, stop = merged(at, at + RUN)
    size = stop - first + 1
    words = np.append(words, np.uint64(0))[places(first, size)]
    words[np.cumsum(size) - 1] = mixed(first.astype(np.uint64) + doc.view(np.uint64))
    return first, size, words.tobytes()


def run_hashes(stream: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first words, hashes) of all ``RUN``-word windows inside the given
    byte spans of a stream."""
    hashes = window_hashes(np.frombuffer(stream, np.uint64), RUN)
    first, stop = merged(-(-starts // 8), stops // 8)
    inside = np.zeros(len(hashes) + RUN, np.int64)
    inside[first] += 1
    inside[np.maximum(stop - RUN + 1, first)] -= 1
    at = np.flatnonzero(np.cumsum(inside)[:len(hashes)])
    return at, hashes[at].view(np.int64)


def without_runs(blocks: list[Block], starts: np.ndarray, stops: np.ndarray) -> list[Block]:
    """Blocks without the words at the given places of their stream. A marked
    article loses only blocks that go whole, and none if they are most of it:
    then its host holds versions of one article."""
    starts, stops = merged(starts, stops)
    gone = np.zeros(int(stops.max(initial=0)) + 1, np.int64)
    gone[starts] += 1
    gone[stops] -= 1
    gone, at, lost, out = np.cumsum(gone) > 0, 0, 0, []
    for block in blocks:
        words = [w for w in block.text.split(" ") if w]
        left = [w for k, w in enumerate(words, at) if k >= len(gone) or not gone[k]]
        at += len(words)
        if left:
            out.append(block if block.marked else Block(" ".join(left), False))
        else:
            lost += len(words)
    return blocks if blocks and blocks[0].marked and 2 * lost > at else out


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id``,
    ``url``, ``html``).

    Character references are decoded, white space in a block becomes one
    space, and blocks are joined by line breaks. Null or empty html, and
    pages without main text, have an empty text. Pages with the same words
    count as one page of their host; a null url is a host of its own kind.
    """
    def streams(batch: pa.RecordBatch) -> Iterator[Streams]:
        hosts, htmls, size = [], [], 0
        for host, html in zip(batch.column("host"), batch.column("html")):
            hosts.append(host.as_py())
            htmls.append(html.as_py() or "")
            size += len(htmls[-1])
            if size > _SLICE:
                yield host_streams(hosts, htmls)
                hosts, htmls, size = [], [], 0
        if hosts:
            yield host_streams(hosts, htmls)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in streams(batch):
                page, at, gram = least_grams(s)
                article = s.article[page]
                # Where the text was found: in an article, beside one, on a page without.
                where = np.where(article == 0, 2, at >= article).astype(np.int8)
                new = np.ones(len(page), bool)
                new[1:] = (gram[1:] != gram[:-1]) | (page[1:] != page[:-1]) | (where[1:] != where[:-1])
                where = where[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram[new]), pa.array(s.host[page[new]]),
                     pa.array(s.doc[page[new]], mask=where == 0), pa.array(where)],
                    ["gram", "host", "doc", "place"])

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary())
        for batch in batches:
            row = 0
            for s in streams(batch):
                page, at, gram = least_grams(s)
                hit = in_filter(candidates, gram)
                cuts = np.searchsorted(page[hit], np.arange(len(s.doc) + 1))
                at = at[hit]
                out = [parts_of(s.words[s.bounds[k]:s.bounds[k + 1]], s.doc[k:k + 1], at[a:b]) if b > a
                       else (None, None, None) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page").slice(row, len(out)), pa.array(s.doc), pa.array(s.host),
                     pa.array(s.article.astype(np.int32)), *(pa.array(c, t) for c, t in zip(zip(*out), types))],
                    ["page", "doc", "host", "article", "first", "size", "words"])
                row += len(out)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.select(["article", "first", "size", "words", "spans"]).to_pylist():
                at, run = run_hashes(row["words"], *(np.array([s[k] for s in row["spans"]], np.int64)
                                                     for k in ("start", "stop")))
                at = places(np.array(row["first"]), np.array(row["size"]))[at]
                # A page counts once for each run, outside its article if it can.
                inside = at < row["article"]
                order = np.argsort(inside, kind="stable")
                order = order[np.unique(run[order], return_index=True)[1]]
                counts = np.zeros(len(at), np.int8)
                counts[order] = np.where(inside[order], 1, 2)
                out.append((at, run, counts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc", "host", "article")), *(pa.array(c, pa.list_(t)) for c, t in zip(
                    zip(*out) if out else [[]] * 3, (pa.int32(), pa.int64(), pa.int8())))],
                ["doc", "host", "article", "at", "run", "counts"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for html, gone in zip(batch.column("html"), batch.column("gone")):
                blocks = page_blocks(html.as_py() or "")
                if gone.is_valid:
                    start = gone.values.to_numpy().astype(np.int64)
                    blocks = without_runs(blocks, start, start + RUN)
                out.append("\n".join(b.text for b in blocks))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(out, pa.string())],
                ["page_id", "url", "text"])

    host = F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1))
    keyed = pages.select("page_id", "url", "html", F.xxhash64(F.coalesce(host, F.lit(""))).alias("host"),
                         row_key("url", "html").alias("page"))
    named = keyed.select("page", "host", "html")
    hosts = written(named.select("host", F.xxhash64("html").alias("html")).distinct().groupBy("host")
                    .agg(F.count("*").alias("of")).where(F.col("of") >= LEAST_PAGES), "maintext")
    # Only runs that can be boilerplate go on: those that a page without an
    # article shares with text outside articles, and those of most pages.
    candidates = key_filter(
        named.mapInArrow(grams, "gram long, host long, doc long, place tinyint").groupBy("gram", "host")
        .agg(F.count("*").alias("pages"), F.min("doc").alias("doc"), F.max("doc").alias("last"),
             F.max("place").alias("place"))
        .where((F.col("pages") >= MOST * LEAST_PAGES) | F.expr("place = 2 and doc < last"))
        .join(hosts, "host", "left")
        .where((F.col("pages") >= MOST * F.col("of")) | F.expr("place = 2 and doc < last")), "gram")
    read = written(named.mapInArrow(parts, "page long, doc long, host long, article int, first array<int>, "
                                           "size array<int>, words binary"), "maintext")
    docs = written(read.where("words is not null").drop("page").dropDuplicates(["doc"]), "maintext")
    spans = repeated_spans(docs.select("doc", F.col("words").alias("text")), 8 * RUN)
    found = written(docs.join(spans.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "doc")
                    .mapInArrow(runs, "doc long, host long, article int, at array<int>, run array<long>, "
                                      "counts array<tinyint>"), "maintext")
    found = found.select("doc", "host", "article", F.inline(F.arrays_zip("at", "run", "counts")))
    # What only one page repeats, such as a refrain, is its own text.
    boilerplate = written(
        found.where("counts > 0").groupBy("run", "host")
        .agg(F.count("*").alias("pages"), F.count_if(F.col("counts") == 2).alias("outside"))
        .where("pages > 1").join(hosts, "host", "left")
        .select("run", (F.col("outside") > 1).alias("outside"),
                F.coalesce(F.col("pages") >= MOST * F.col("of"), F.lit(False)).alias("anywhere"))
        .where("outside or anywhere"), "maintext")
    gone = (found.where("article = 0 or at < article").join(boilerplate, "run")
            .where("anywhere or (article = 0 and outside)").groupBy("doc").agg(F.collect_list("at").alias("gone")))
    # Written, so that Spark knows its size when it chooses how to join.
    gone = written(read.select("page", "doc").distinct().join(gone, "doc").select("page", "gone"), "maintext")
    return (keyed.join(gone, "page", "left").select("page_id", "url", "html", "gone")
            .mapInArrow(texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, "
                               "url string, text string"))
