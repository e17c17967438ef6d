"""Periodic runs, token files and vector clusters against plain versions, on
small rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthgrid.llm import tokenfiles
from hearthgrid.llm.centroids import cluster, nearest_centroids
from hearthgrid.llm.jobs import tokenizer_path
from hearthgrid.llm.periodicity import find_runs, periodic_runs, repetition_report
from hearthgrid.llm.tokenfiles import read_tokens, write_tokens


def plain_runs(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """Every period tried at every place."""
    out = set()
    for period in range(1, len(words) // repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(least, repeats * period):
                part = words[i:i + length]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    out.add((i, length, period))
            i = max(j, i + 1)
    return sorted(out, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    draw = random.Random(1)
    for _ in range(800):
        words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randrange(90))]
        if len(words) > 5 and draw.random() < 0.6:
            a, p = draw.randrange(len(words) - 1), draw.randrange(1, 12)
            for i in range(a + p, len(words)):
                words[i] = words[i - p]
        for least, repeats in ((24, 3), (6, 2), (2, 2)):
            assert find_runs(words, least, repeats) == plain_runs(words, least, repeats)


@pytest.fixture(scope="module")
def odd_texts() -> list[tuple]:
    """Made-up rows: refrains within refrains, odd white space, nulls,
    repeated rows and ids, and a long text that repeats one phrase."""
    draw = random.Random(4)
    refrain = " ".join(["la la la di da"] * 9)
    return [(3, "so " + refrain + " end"), (1, None), (2, ""), (None, " \t\n"), (5, "word " * 23),
            (6, "word\x0b" * 24), (7, " ".join((["a"] * 9 + ["b"]) * 6)), (3, "so " + refrain + " end"),
            (3, "another text with this id"), (9, "été à la plage\n" * 4000), (None, "no id <|endoftext|> x"),
            (8, " ".join(str(draw.randrange(3)) for _ in range(3000))), (10, "  spaces   and 中文 — 😀's")]


def test_texts_without_their_repeats(spark, odd_texts):
    docs = spark.createDataFrame(odd_texts, "doc_id long, text string").withColumn("id", F.lit("own"))
    want, report = [], []
    for doc_id, text in odd_texts:
        words = (text or "").encode().split()
        runs = plain_runs(words, 24, 3) if len(words) < 4000 else [(0, len(words), 4)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        want.append((doc_id, runs, left))
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        report.append((doc_id, len(runs), *(top or (None,) * 3), top and 1000 * top[1] // top[2],
                       hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                       hashlib.sha256(left.encode()).hexdigest()))
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, repetition_report(docs).collect()), key=repr) == sorted(report, key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_code_lengths_cost_no_more_than_huffman_codes():
    import heapq

    draw = random.Random(2)
    for _ in range(60):
        counts = np.array([int(draw.expovariate(0.01)) for _ in range(draw.randrange(2, 300))] + [1, 1])
        heap, cost = [int(c) for c in counts if c], 0
        heapq.heapify(heap)
        while len(heap) > 1:
            heap_sum = heapq.heappop(heap) + heapq.heappop(heap)
            cost += heap_sum
            heapq.heappush(heap, heap_sum)
        assert (tokenfiles.code_lengths(counts) * counts).sum() == cost
        tight = tokenfiles.code_lengths(counts, 9)
        assert tight.max() <= 9 and (0.5 ** tight[tight > 0]).sum() <= 1
    # Fibonacci counts ask for codes as long as there are ids.
    steep = [1, 1]
    while len(steep) < 40:
        steep.append(sum(steep[-2:]))
    lengths = tokenfiles.code_lengths(np.array(steep))
    assert lengths.max() == tokenfiles.LONGEST and (0.5 ** lengths.astype(float)).sum() == 1


def test_token_files_round_trip(spark, odd_texts, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfiles, "BLOCK_IDS", 60)
    docs = spark.createDataFrame(odd_texts, "doc_id long, text string").coalesce(1)
    path = f"{tmp_path}/store"
    write_tokens(docs, path, tokenizer_path("byte_bpe_50k.json"))
    coder, want, at = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), [], 0
    for doc_id, text in sorted(odd_texts, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        want.append((doc_id, at, len(ids) // 4, zlib.crc32(ids), ids))
        at += len(ids) // 4
    got = [tuple(r) for r in read_tokens(spark, path, keep_ids=True).orderBy("start").collect()]
    assert got == want
    assert spark.read.parquet(f"{path}/blocks").count() > 4
    write_tokens(docs.limit(0), f"{path}-empty", tokenizer_path("byte_bpe_50k.json"))
    assert read_tokens(spark, f"{path}-empty").count() == 0


def test_clusters_match_brute_force(spark):
    draw = np.random.default_rng(6)
    middles = draw.normal(0, 2, (5, 8)) + draw.normal(0, 3, (5, 1))
    vectors = middles[draw.integers(0, 5, 300)] + draw.normal(0, 0.1, (300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(7, rows[7][1]), (7, rows[8][1]), (None, rows[9][1])]  # repeated and missing ids
    odd = [(400, None), (401, []), (402, [1.0] * 7), (403, [None] + [1.0] * 7), (404, [math.nan] * 8),
           (405, [math.inf] * 8)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("own"))
    found = cluster(df, count=12, rounds=4, seed=3, width=8)

    whole = np.array([[math.floor(256 * x) for x in v] for _, v in rows])
    first = sorted((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v.tolist())
                   for (i, _), v in zip(rows, whole) if i is not None)[:12]
    centroids = np.array([v for _, v in first])

    def assign():
        distances = ((whole[:, None] - centroids[None]) ** 2).sum(2)
        return distances.argmin(1), distances.min(1)

    for _ in range(4):
        label, _ = assign()
        for c in set(label.tolist()):
            centroids[c] = whole[label == c].sum(0) // (label == c).sum()
    label, distance = assign()
    want = [(i, int(c), int(d)) for (i, _), c, d in zip(rows, label, distance)]
    assert sorted(map(tuple, found.members.collect()), key=repr) == sorted(want, key=repr)
    table = {r.cluster: (r.centroid, r.n, r.inertia) for r in found.centroids.collect()}
    assert table == {c: (centroids[c].tolist(), int((label == c).sum()), int(distance[label == c].sum()))
                     for c in range(12)}
    # Vectors of different levels let the search skip most centroids.
    assert nearest_centroids(whole, centroids)[2] < len(whole) * 12 / 2


def test_clusters_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = cluster(df, count=5, rounds=2, width=2)
    assert {tuple(r) for r in found.members.collect()} == {(1, 0, 0), (2, 0, 0)}  # ties to the smaller number
    assert found.centroids.count() == 2
    assert cluster(df.limit(0), count=5, rounds=2, width=2).members.count() == 0
