"""The whole corpus pipeline over a small corpus made up here."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river stone house light green under walked evening letter garden window morning quiet street".split()


def test_pipeline_keeps_clean_documents_and_own_columns(spark, tmp_path):
    draw = random.Random(5)

    def text(n: int) -> str:
        return " ".join(draw.choice(WORDS) + str(draw.randrange(90)) for _ in range(n))

    clean = {i: text(60 + i) for i in range(120)}
    secret = text(30) + " password: made-up-For-Tests1 " + text(30)
    texts = clean | {200: clean[7], 201: clean[8] + " more", 202: secret, 203: None, 204: "",
                     205: " ".join(w + "***" for w in text(50).split())}
    rows = [(i, t, "en", "web", len(t or ""), "own", "own", [1]) for i, t in texts.items()]
    rows.append(rows[3])  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "language string, secrets string, epoch array<int>")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in clean] + [(205, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "language", "secrets", "epoch"], name
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == set(clean) | {202}
    assert all(left[i].text == t for i, t in clean.items())
    assert "made-up" not in left[202].text and left[202].n_chars == len(left[202].text)
    assert {(r.language, r.secrets, *r.epoch) for r in left.values()} == {("own", "own", 1)}

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(left)
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 1024
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
