"""Quality rules whose cutoffs are set with a guarantee.

Every rule is a share of a text, such as symbols per character, that must
not exceed a cutoff. Cutoffs come from labelled documents, per stratum. An
exact binomial test shows for which of them, at the asked confidence, at
most the allowed share of good documents is rejected; of these the one that
rejects most bad documents net of good ones is taken. Cutoffs are tested
from the most lenient down and the first failure ends the sequence, which
needs no correction within it; strata share the error probability
(Bonferroni).

In every stratum one level sets the cutoffs of all rules, in fixed
proportions, and is tested with the full risk. Strata with too few labelled
documents for any proof are pooled, with documents of no stratum, and proven
as one. What holds for them also judges strata without labels; where no
stratum is small, all labelled documents together are the pool.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.llm.stored import written
from hearthgrid.llm.textstats import with_stats

#: Share -> (part, whole), names of text statistics.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "same_word_again": ("n_same_next", "n_words"),
    "capitals": ("n_upper", "word_chars"),
    "exclamations": ("n_exclaims", "n_words"),
    "bare_words": ("n_bare", "n_words"),
}
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 200
#: Steps that a rule's cutoff rises with each common level, in proportion to
#: the shares that ordinary prose stays below.
LEVEL_STEPS = {"symbols": 1, "duplicate_lines": 3, "repeated_words": 2, "same_word_again": 1,
               "capitals": 3, "exclamations": 1, "bare_words": 2}


def proven(rejected: int, good: int, risk: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` documents prove a rejection rate of
    at most ``risk``: fewer or as many would be rejected with a probability
    of at most ``error`` at that rate."""
    if rejected >= good * risk:
        return False
    i = np.arange(rejected, dtype=float)
    terms = np.concatenate(([0.0], np.cumsum(np.log((good - i) / (i + 1)))))
    terms += np.arange(rejected + 1) * math.log(risk / (1 - risk)) + good * math.log1p(-risk)
    top = terms.max()
    return top + math.log(np.exp(terms - top).sum()) <= math.log(error)


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int | None:
    """The best proven cutoff; ``good[k]`` and ``bad[k]`` documents have a
    share above ``k - 1`` and up to ``k`` steps."""
    good_above, bad_above = good.sum() - np.cumsum(good), bad.sum() - np.cumsum(bad)
    best, most = None, 0
    for k in range(len(good) - 1, -1, -1):
        if not proven(int(good_above[k]), int(good.sum()), risk, error):
            break
        if bad_above[k] - good_above[k] > most:
            best, most = k, int(bad_above[k] - good_above[k])
    return best


def _step(rule: str) -> Column:
    part, whole = RULES[rule]
    share = F.ceil(STEPS * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return F.least(share, F.lit(STEPS)).cast("int")


def large_strata(good: dict[str | None, int], risk: float, error: float) -> list[str]:
    """Strata with enough good documents for a proof of their own, beside
    that of the pool."""
    names = sorted((s for s in good if s is not None), key=lambda s: (-good[s], s))
    while names and not proven(0, good[names[-1]], risk, error / (len(names) + 1)):
        names.pop()
    return names


def learn_cutoffs(stats: DataFrame, labels: DataFrame, stratum: str, risk: float,
                  confidence: float) -> dict[str | None, int]:
    """``{stratum: level}``, with the pool's level under None. All labelled documents are counted; the
    driver gets the counts."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    level = F.greatest(*(F.ceil(_step(r) / n) for r, n in LEVEL_STEPS.items())).cast("int")
    rows = (stats.join(known, "doc_id").groupBy(stratum, "quality", level.alias("level"))
            .count().collect())
    good: dict[str | None, int] = {}
    for s, quality, _, n in rows:
        good[s] = good.get(s, 0) + n * quality
    large = set(large_strata(good, risk, 1 - confidence))
    pooled = set(good) - large or large
    counts: dict[str | None, np.ndarray] = {}
    for s, quality, step, n in rows:
        for group in {s} & large | ({None} if s in pooled else set()):
            counts.setdefault(group, np.zeros((2, STEPS + 1), np.int64))[quality, step] += n
    found = {group: choose_cutoff(of_group[1], of_group[0], risk, (1 - confidence) / len(counts))
             for group, of_group in counts.items()}
    # A large stratum without a level of its own is not judged by the pool's.
    return {group: STEPS if cutoff is None else cutoff for group, cutoff in found.items()}


def judge(docs: DataFrame, labels: DataFrame, risk: float = 0.05, confidence: float = 0.95,
          stratum: str = "lang", text: str = "text", carry: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``stratum``, its text statistics,
    ``base_failed``, ``failed_rules`` and ``kept``, and the column
    ``carry``, such as a struct of the whole row.

    Fixed rules reject texts with fewer than 10 words, or with more than a
    fifth of their words in repeated 5-word windows. The learned rules
    reject at most ``risk`` of the good documents of each stratum, at this
    ``confidence`` for all strata together; small strata and the null one
    count as one stratum. Null texts count as empty; documents of a stratum
    without any labels meet the fixed rules only.
    """
    stats = written(with_stats(docs, text, ("doc_id", stratum)), "quality-rules")
    levels = learn_cutoffs(stats, labels, stratum, risk, confidence)

    level = F.lit(levels.get(None, STEPS))
    for name in sorted(s for s in levels if s is not None):
        level = F.when(F.col(stratum) == name, levels[name]).otherwise(level)

    def fails(rule: str) -> Column:
        return F.when(_step(rule) > level * LEVEL_STEPS[rule], F.lit(rule))

    if carry:  # read again rather than written with the statistics
        stats = with_stats(docs, text, ("doc_id", stratum, carry))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (stats.withColumn("base_failed", base)
            .withColumn("failed_rules", F.array_compact(F.array(*(fails(r) for r in RULES))))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
