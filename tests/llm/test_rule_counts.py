"""Text statistics behind the quality rules, and strata without labels, on
texts made up here."""

from __future__ import annotations

import random
import re

from hearthgrid.llm.qualityrules import judge

LABELS = "doc_id long, quality int"


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_match_a_plain_version(spark):
    draw = random.Random(12)
    pieces = ["a", "b", "é", "中文", "😀", "#", "$5", "<b>", " ", "  ", "\n", "\n\n", "\t", "\x0b", "\r\n", "a b a b a"]
    texts = [None, "", " \n ", "one", "a b c d e a b c d e", "x\nx\n x\nx"] + [
        "".join(draw.choice(pieces) + draw.choice(["", " ", " ", "\n"]) for _ in range(draw.randrange(60)))
        for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' as lang")
    got = {r.doc_id: r for r in judge(docs, spark.createDataFrame([], LABELS)).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed)  # no labels, no learned rules


def test_languages_without_labels_are_judged_by_the_pool(spark):
    def text(seed: int, ending: str) -> str:
        return " ".join(f"{chr(97 + seed % 26)}{seed}w{k}{ending}" for k in range(40))

    rows = [(i, text(i, "***" if i % 5 == 0 else ""), ("en", "fr")[i % 2]) for i in range(600)]
    new = [(1000, text(1, "***"), "pl"), (1001, text(2, ""), "pl"), (1002, text(3, "***"), None)]
    docs = spark.createDataFrame(rows + new, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(600)], LABELS)
    kept = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert kept == {i: "***" not in t for i, t, _ in rows + new}
