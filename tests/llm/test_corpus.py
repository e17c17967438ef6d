"""Corpus operators against brute force on small rows made up here."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthgrid.llm import maintext, neardup, qualitymodel, qualityrules, substrings, webarchive
from hearthgrid.llm.mixing import leaf_budgets, mix
from hearthgrid.llm.neardup import near_duplicates
from hearthgrid.llm.packing import fit_counts, pack
from hearthgrid.llm.secrets import RULES, find_secrets, masked, required_trigrams
from hearthgrid.llm.vectors import nearest
from hearthgrid.llm.jobs import tokenizer_path

WORDS = [f"{a}{b}" for a in ("lor", "ip", "dol", "sit", "am", "con", "é") for b in ("em", "um", "et", "or")]


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: near copies, a chain of them, exact copies, a shared
    passage, odd rows and a very long text."""
    base, passage = words(1, 120), " ".join(words(2, 60))
    rows = [" ".join(base), " ".join(base[:-6] + words(3, 6)), " ".join(base[8:-6] + words(4, 14)),
            " ".join(base), " ".join(words(5, 40)) + " " + passage, passage + " " + " ".join(words(6, 90)),
            None, "", " \n\t", "two words", "Two  WORDS", "one", "x " * 400,
            " ".join(words(7, 20_000)), " ".join(words(8, 200)).replace(" ", " ")]
    return [(i, t, "en", "made up") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {}
    for i, text, *_ in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert label[2] == 0 and label[10] == 9


def test_variants_meet_through_their_original(spark, monkeypatch):
    # Made-up variants, each near the original but not near one another.
    base, draw = words(30, 400), random.Random(31)
    rows = [(1000, " ".join(base))]
    for i in range(400):
        variant = list(base)
        for k in draw.sample(range(2, 398), 10):
            variant[k] = f"new{i}x{k}"
        rows.append((i, " ".join(variant)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for part in (neardup.PART_SHINGLES, 20_000):
        monkeypatch.setattr(neardup, "PART_SHINGLES", part)
        assert {r.component_id for r in near_duplicates(df).collect()} == {0}


def test_repeated_strings_match_brute_force(docs, texts):
    raw = {i: (t or "").encode() for i, t, *_ in texts}
    starts = collections.Counter(b[k:k + 200] for b in raw.values() for k in range(len(b) - 199))
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in substrings.remove_repeats(docs).collect()}
    for i, b in raw.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 199):
            if starts[b[k:k + 200]] > 1:
                gone[k:k + 200] = True
        assert got[i] == (int(gone.sum()), np.frombuffer(b, np.uint8)[~gone].tobytes()), i
    assert got[0][0] == len(raw[0]) and got[4][0] > 200


def test_split_anchors_are_merged_by_binary_search():
    draw = random.Random(5)
    pieces = [bytes(draw.choice(b"ab") for _ in range(40)) for _ in range(8)]
    sides = np.array([0, 1] * 4)
    got = substrings.repeated_windows(pieces, sides, 9)
    held = [{p[k:k + 9] for p, s in zip(pieces, sides) if s == side for k in range(32)} for side in (0, 1)]
    for piece, side, at in zip(pieces, sides, got):
        assert list(at) == [k for k in range(32) if piece[k:k + 9] in held[1 - side]]


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = pack(docs, tokenizer_path("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}).collect()
    for i, text, *_ in texts:
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for taken in places.values():
        at = 0
        for offset, length in sorted(taken):
            assert offset == at
            at += length
        assert at <= 1024


def test_bulk_best_fit_equals_one_at_a_time():
    draw = random.Random(9)
    for _ in range(30):
        counts = collections.Counter(draw.randint(1, 20) for _ in range(draw.randint(1, 80)))
        gaps: list[int] = []
        for length in sorted(counts.elements(), reverse=True):
            fits = [g for g in gaps if g >= length]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else 20) - length)
        used = {first + r // each for _, _, n, first, each, _ in fit_counts(dict(counts), 20) for r in range(n)}
        assert len(used) == len(gaps)


def test_secrets_and_masks(spark):
    # Made-up credentials.
    key, digest = "AKIA" + "Z9" * 9, "0123456789abcdef" * 2
    rows = [(1, f'é my Token = "abc.def-1" and {key}; {digest}'), (2, "token: abc"), (3, None),
            (4, ""), (5, f"password:{digest} secret=token=abcdefg"), (6, "AKIA123 deadbeef")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in found.withColumn("masked", masked(F.col("text"), F.col("secrets"))).collect()}
    for i, text in rows:
        text = text or ""
        expected = [(m.start(), n, m.end()) for n, rule in enumerate(RULES)
                    for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least]
        assert [tuple(s)[:3] for s in got[i].secrets] == sorted(expected)
    assert got[1].masked == "é my [assign] and [access]; [hex]".replace("[assign]", '[assign]"')
    assert got[3].masked is None
    assert frozenset() in required_trigrams("[0-9a-f]{24,}")
    assert required_trigrams("(?:abc|x?bcd)e") == {frozenset({"abc", "bce"}), frozenset({"bcd", "cde"})}


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=8).round(1).tolist()) for i in range(60)] + [
        (60, None), (61, [None] * 8), (62, [float("nan")] * 8), (63, [float("inf")] * 8)]
    rows += [(64 + i, rows[3][1]) for i in range(9)]  # ties
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, nearest(df, df.where("vec_id % 10 = 0"), k=5).collect()))
    fine = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)
            for i, v in rows if v and v[0] is not None and np.isfinite(v).all()}
    expected = []
    for q in (i for i in fine if i % 10 == 0):
        best = sorted((-int(fine[q] @ v), i) for i, v in fine.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == sorted(expected)


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "<p>WARC/1.1\r\nWARC-Type: response\r\n\r\n</p>"), (2, None, "é" * 90_000),
             (3, "http://a.example/2", "é" * 90_000), (4, "u", None), (5, "u", ""), (None, "u", "lost"),
             (1, "http://a.example/x y", "another row")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    webarchive.write_archives(df, str(tmp_path / "w"))
    records = webarchive.read_archives(spark, str(tmp_path / "w")).collect()
    assert len({r.record_id for r in records}) == len(pages)
    got = sorted((re.sub(r":\d+>$", ">", r.record_id), r.kind, r.payload_bytes, r.digest, r.complete)
                 for r in records)

    def row(i, kind, html):
        raw = html.encode()
        return f"<urn:page:{i}>", kind, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), True

    kinds = ["response", "response", "revisit", "response", "revisit", "response", "response"]
    assert got == sorted(row(i, k, h or "") for (i, _, h), k in zip(pages, kinds))
    assert webarchive.unchunked(b"5\r\nab\r\n0\r\n\r\n") is None


def test_archives_keep_every_row_of_a_repeated_page_id(spark, tmp_path):
    pages = [(1, "u", "a" * 90_000), (5, "u", "a" * 90_000), (5, "u", "b" * 90_000), (5, "u", "b" * 90_000),
             (None, "u", "c" * 90_000), (None, "u", "d" * 90_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    webarchive.write_archives(df, str(tmp_path / "w"))
    records = {r.record_id: r for r in webarchive.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(records) == len(pages) and all(r.complete for r in records.values())
    stored = [records[r.refers_to or r.record_id].payload.decode() for r in records.values()]
    assert sorted(stored) == sorted(html for *_, html in pages)
    assert [r.record_id.split(":")[2] for r in records.values() if r.kind == "revisit"] == ["5"]


def test_main_text(spark):
    menu = "Home News Weather Sports Culture Science Travel Food Style Opinion Letters Archive Contact Imprint"
    pages = [(1, "http://a.example/1", "<nav>x</nav><article><h1>T &amp; U</h1><p>a\n b<b>c</b><p>Same line."
                                       "<div class='ad'>buy</div><ul class=comments><li>hm</ul></article>end"),
             (2, "http://a.example/2", f"<div>{menu}</div><div>first story of the day</div>"),
             (3, "http://a.example/3", f"<div>{menu}</div><div>second story</div>"),
             (4, "http://b.example/3", f"<div>{menu}</div>"), (5, None, None), (6, "x", "<p>cut <a href='"),
             (7, "x", "<script>var a='</p>'</script><p>1 &lt; 2</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in maintext.main_text(df).collect()}
    assert got == {1: "T & U\na bc\nSame line.", 2: "first story of the day", 3: "second story", 4: menu,
                   5: "", 6: "cut", 7: "1 < 2"}


def test_text_that_one_page_repeats_stays(spark):
    menu, refrain = " ".join(words(20, 15)), " ".join(words(21, 20))
    pages = [(1, "http://a.example/1", f"<div>{menu}</div><p>one</p><p>{refrain}</p><p>two</p><p>{refrain}</p>"),
             (2, "http://a.example/2", f"<div>{menu}</div><p>three</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in maintext.main_text(df).collect()}
    assert got == {1: f"one\n{refrain}\ntwo\n{refrain}", 2: "three"}


def test_what_a_host_repeats_is_judged_on_pages_with_articles_too(spark):
    """Made-up pages: a notice that no markup names, a passage that a few
    articles quote, and a host that holds versions of one article."""
    notice, quote, version = (" ".join(words(seed, 18)) for seed in (30, 31, 32))
    menu = " ".join(words(33, 16))
    pages, want = [], {}
    for i in range(24):
        own = [" ".join(words(100 + i, 30)), " ".join(words(200 + i, 9)), *([quote] if i < 8 else [])]
        pages.append((i, f"http://a.example/{i}", f"<nav>{menu}</nav><article><p>{own[0]}</p><p>{notice}</p>"
                      + "".join(f"<p>{p}</p>" for p in own[1:]) + "</article>"))
        want[i] = "\n".join(own)
        pages.append((50 + i, f"http://b.example/{i}", f"<article><p>{version}</p><p>{i}</p></article>"))
        want[50 + i] = f"{version}\n{i}"
    # No article is marked here; the menu is known from the other pages.
    pages.append((99, "http://a.example/99", f"<div>{menu}</div><p>{quote}</p><p>unique</p>"))
    want[99] = f"{quote}\nunique"
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in maintext.main_text(df).collect()} == want


@pytest.mark.parametrize("page, text", [
    ("<body class='single has-sidebar'><article class='post comment-open'><p>story</article>", "story"),
    ("<main id=search><p>story</main>", "story"),
    ("<article><p class=ad>buy<p>one<div>two</div></article>", "one\ntwo"),
    ("<article><ul><li class=ad>buy<ul><li>now</ul><li>one</ul><p>two</article>", "one\ntwo"),
    ("<article><div><p class=ad>buy</div>one</article>", "one"),
    ("<article><div class='box ad'><p>buy<div>now</div><p>it</div>one</article>", "one"),
    ("<article>one <span class=ad>buy <span>now</span> it</span> two</article>", "one two"),
    ("<article>one <span class=ad>buy", "one"),
])
def test_marks_leave_out_only_their_own_element(page, text):
    assert "\n".join(b.text for b in maintext.page_blocks(page)) == text


def test_rules_and_model(spark):
    good = [(i, " ".join(words(i, 60)), "en", 1) for i in range(1500)]
    bad = [(2000 + i, " ".join(w + "***" for w in words(i, 60)), "en", 0) for i in range(300)]
    rows = spark.createDataFrame(good + bad + [(5000, None, None, None), (5001, "a b", "en", None)],
                                 "doc_id long, text string, lang string, quality int")
    verdicts = {r.doc_id: r for r in qualityrules.judge(rows.drop("quality"), rows).collect()}
    assert all(verdicts[i].kept for i, *_ in good) and not any(verdicts[i].kept for i, *_ in bad)
    assert verdicts[5000].base_failed and verdicts[5000].n_words == 0
    scores = {r.doc_id: r for r in qualitymodel.score_documents(rows.drop("quality"), rows).collect()}
    assert len(scores) == 1802 and 0 <= scores[5000].score <= 1
    held = [(i, q) for i, _, _, q in good + bad if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(scores[i].held_out and scores[i].predicted == q for i, q in held)


def test_small_strata_get_learned_rules(spark):
    # Made-up texts; the bad ones are full of symbols.
    sizes = {"en": 1500, "de": 100, "fr": 50, "es": 50, None: 50}
    rows = []
    for lang, n in sizes.items():
        rows += [(len(rows) + i, " ".join(words(i, 60)), lang, 1) for i in range(n)]
        rows += [(len(rows) + i, " ".join(w + "***" for w in words(i, 60)), lang, 0) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = {r.doc_id: r.kept for r in qualityrules.judge(df.drop("quality"), df).collect()}
    assert kept == {i: quality == 1 for i, _, _, quality in rows}
    assert qualityrules.large_strata({"a": 90, "b": 90, "c": 90, "d": 90}, .05, .05) == ["a", "b", "c", "d"]
    assert qualityrules.large_strata({"a": 90, "b": 90, "c": 90, "d": 89}, .05, .05) == ["a", "b", "c"]


def test_binomial_proof_is_exact():
    from math import comb

    for n, k in ((40, 0), (200, 3), (500, 10)):
        tail = sum(comb(n, i) * .05**i * .95**(n - i) for i in range(k + 1))
        assert qualityrules.proven(k, n, .05, tail * 1.001)
        assert not qualityrules.proven(k, n, .05, tail * .999)


def test_mixing(spark):
    budgets = leaf_budgets({("a", "x"): 100, ("a", "y"): 10, ("b", "x"): 1000}, {("a",): 1, ("b",): 1},
                           200, 0, 1)
    # The shortage of a-y goes to its sibling a-x before b gets any.
    assert {k: round(v) for k, v in budgets.items()} == {("a", "x"): 90, ("a", "y"): 10, ("b", "x"): 100}
    rows = [(i, "word " * 20, "en" if i % 3 else None) for i in range(3000)] + [(None, None, "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = mix(df, {"language": "lang"}, {("en",): 1, ("none",): 3}, budget=0.5)
    counts = {r.language: r["count"] for r in out.groupBy("language").count().collect()}
    assert abs(counts["none"] - 1125) <= 2 and abs(counts["en"] - 375) <= 2


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for out in (near_duplicates(docs), substrings.remove_repeats(docs), find_secrets(docs),
                pack(docs, tokenizer_path("byte_bpe_50k.tiktoken")), nearest(vectors, vectors),
                maintext.main_text(pages), qualityrules.judge(docs, labels),
                qualitymodel.score_documents(docs, labels), mix(docs, {"language": "lang"}, {})):
        assert out.count() == 0
