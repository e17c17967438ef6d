"""Quality classifier: a generalised additive model with pairwise terms.

The score of a text is a sum of lookup tables, one for each feature and for
the strongest feature pairs, put through the logistic function. Tables are
learned by boosting: in cycles over the features, each step fits a tree of
up to four leaves to one feature's bins and adds a small part of it to the
table. Pairs follow on what the single features leave unexplained. Scoring
bins all features of a batch and adds up table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.stored import written
from hearthgrid.llm.textstats import with_stats

#: Feature -> (part, whole): shares of a text and mean lengths.
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclaims", "n_words"),
    "bare_words": ("n_bare", "n_words"),
    "same_word_again": ("n_same_next", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
FEATURES = (*SHARES, "log_words")
BINS = 64
#: Bins of a pair's side.
SIDE = 8
PAIRS = 8


class Model(NamedTuple):
    edges: list[np.ndarray]
    base: float
    tables: np.ndarray  # features x BINS
    pairs: list[tuple[int, int, np.ndarray]]  # with a SIDE x SIDE table


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Rows x ``FEATURES``."""
    return np.stack([*(stats[a] / np.maximum(stats[b], 1) for a, b in SHARES.values()),
                     np.log1p(stats["n_words"])], 1)


def binned(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(edges)], 1)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """(gain, first bin of the right side) of the best cut."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - g.sum()**2 / (h.sum() + 1)
    k = int(gain.argmax())
    return float(gain[k]), k + 1


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Values of a depth-two tree over neighbouring bins."""
    out = np.empty(len(g))
    _, cut = _split(g, h)
    for a, b in ((0, cut), (cut, len(g))):
        gain, inner = _split(g[a:b], h[a:b])
        for c, d in ((a, a + inner), (a + inner, b)):
            if d > c:
                out[c:d] = -g[c:d].sum() / (h[c:d].sum() + 1)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """(gain, values) of a tree that cuts one side, then the other."""
    best = (-1.0, np.zeros_like(g))
    for flip in (False, True):
        a, b = (g.T, h.T) if flip else (g, h)
        _, cut = _split(a.sum(1), b.sum(1))
        values, gain = np.zeros_like(a), 0.0
        for rows in (slice(0, cut), slice(cut, None)):
            _, inner = _split(a[rows].sum(0), b[rows].sum(0))
            for columns in (slice(0, inner), slice(inner, None)):
                x, y = a[rows, columns].sum(), b[rows, columns].sum() + 1
                values[rows, columns] = -x / y
                gain += x * x / y
        if gain > best[0]:
            best = (gain, values.T if flip else values)
    return best


def fit(x: np.ndarray, y: np.ndarray, cycles: int = 150, pair_cycles: int = 60,
        rate: float = 0.1) -> Model:
    """Learns a model from feature rows and 0/1 labels."""
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1]))
             for k in range(x.shape[1])]
    bins = binned(x, edges)
    rest = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
    base = float(np.log(rest / (1 - rest)))
    total = np.full(len(y), base)
    tables = np.zeros((x.shape[1], BINS))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return p - y, p * (1 - p)

    for _ in range(cycles):
        for k in range(x.shape[1]):
            g, h = slopes()
            step = rate * _tree(np.bincount(bins[:, k], g, BINS), np.bincount(bins[:, k], h, BINS))
            tables[k] += step
            total += step[bins[:, k]]

    def cells(i: int, j: int) -> np.ndarray:
        return bins[:, i] * SIDE // BINS * SIDE + bins[:, j] * SIDE // BINS

    def grid(at: np.ndarray) -> tuple[float, np.ndarray]:
        g, h = slopes()
        return _pair_tree(*(np.bincount(at, v, SIDE * SIDE).reshape(SIDE, SIDE) for v in (g, h)))

    ranked = sorted(((grid(cells(i, j))[0], i, j) for i in range(x.shape[1]) for j in range(i)),
                    reverse=True)[:PAIRS]
    pairs = [(i, j, cells(i, j), np.zeros((SIDE, SIDE))) for _, i, j in ranked]
    for _ in range(pair_cycles):
        for _, _, at, table in pairs:
            step = rate * grid(at)[1]
            table += step
            total += step.ravel()[at]
    return Model(edges, base, tables, [(i, j, table) for i, j, _, table in pairs])


def score(model: Model, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each feature row."""
    bins = binned(x, model.edges)
    total = model.base + model.tables[np.arange(bins.shape[1]), bins].sum(1)
    for i, j, table in model.pairs:
        total += table[bins[:, i] * SIDE // BINS, bins[:, j] * SIDE // BINS]
    return 1 / (1 + np.exp(-total))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by their id, that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame, most_rows: int = 50_000,
                    cutoff: float = 0.3, text: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    The model is fitted on the driver to at most ``most_rows`` labelled
    documents outside the held-out fifth, chosen by a hash of their id.
    Only the text is used. Empty and null texts are scored like any other;
    a null id counts as not held out. Without labels of both kinds the
    score is the share of good labels, or 0.5 with none.
    """
    stats = written(with_stats(docs, text), "quality-model")
    known = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .where(~held_out(F.col("doc_id"))))
    sample = (stats.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "n_words")
              .limit(most_rows).toArrow())
    y = sample["quality"].to_numpy().astype(float)
    model = None
    if len(np.unique(y)) == 2:
        model = fit(features({c: sample[c].to_numpy() for c in stats.columns[1:]}), y)
    flat = float(y.mean()) if len(y) else 0.5

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({c: batch.column(c).to_numpy() for c in batch.schema.names[1:]})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array(score(model, x) if model else np.full(len(x), flat))],
                ["doc_id", "score"])

    return stats.mapInArrow(scores, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= cutoff).cast("int").alias("predicted"))
