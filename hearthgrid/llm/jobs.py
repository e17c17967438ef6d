"""Corpus jobs: read the tables under ``root``, run one operator over all
of their rows, and return one row per document, page or query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthgrid.llm.centroids import cluster
from hearthgrid.llm.maintext import main_text
from hearthgrid.llm.mixing import mix
from hearthgrid.llm.neardup import near_duplicates
from hearthgrid.llm.packing import pack
from hearthgrid.llm.qualitymodel import score_documents
from hearthgrid.llm.qualityrules import judge
from hearthgrid.llm.secrets import BASE_RULES, find_secrets
from hearthgrid.llm.substrings import remove_repeats
from hearthgrid.llm.tokenfiles import read_tokens, write_tokens
from hearthgrid.llm.vectors import nearest
from hearthgrid.llm.webarchive import read_archives, write_archives
from hearthgrid.session import run_folder
from hearthgrid.sources.tables import read_table

#: Branches of the mixing tree and their weights among siblings. Documents
#: are told apart by length, then language, then source.
MIX_PATH = {
    "domain": "case when length(text) >= 10000 then 'long reads' "
              "when length(text) >= 1000 then 'articles' else 'notes' end",
    "language": "lang",
    "origin": "source",
}
MIX_WEIGHTS = {
    ("notes",): 1.0, ("articles",): 6.0, ("long reads",): 3.0,
    **{(domain, "en"): 3.0 for domain in ("notes", "articles", "long reads")},
}


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, by its text alone."""
    return score_documents(read_table(spark, root, "documents").select("doc_id", "text"),
                           read_table(spark, root, "labels"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they are
    judged by."""
    return judge(read_table(spark, root, "documents").select("doc_id", "text", "lang"),
                 read_table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when strings of 200 bytes that occur more
    than once in the corpus are cut, and the digest of what it keeps."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of each document, and whether it is the
    one of its component that stays."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 1024."""
    return pack(read_table(spark, root, "documents").select("doc_id", "text"),
                tokenizer_path("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, capacity=1024, end_id=2)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector the five others most like it."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    docs = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda m: m["number"] < len(BASE_RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda m: F.concat_ws(
            ":", m["kind"], m["start"].cast("string"), m["stop"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda m: m["kind"] == kind)).cast("long")

    counts = [count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return docs.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                       listed(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a training run of the corpus' size reads, and in
    which epochs, to meet the weights of domains, languages and sources."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return mix(docs, MIX_PATH, MIX_WEIGHTS, budget=1.0, most_epochs=4).select(
        "doc_id", "epoch", *MIX_PATH, F.octet_length("text").alias("n_bytes"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives, reads these back, and returns what
    each page's record holds."""
    path = f"{run_folder(spark, 'webarchive')}/archives"
    write_archives(read_table(spark, root, "pages"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, "<urn:page:([^:]*):", 1).try_cast("long")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"), "complete")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, root, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each vector among 40, its distance from the centroid,
    and how tight its cluster and all clusters are."""
    found = cluster(read_table(spark, root, "embeddings").select("vec_id", "embedding"),
                    count=40, rounds=5, seed=2)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # One row per cluster.
    clusters = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"), digest.alias("centroid_sha256"))
    return (found.members.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as files of token ids and reads them back."""
    path = run_folder(spark, "token-files")
    write_tokens(read_table(spark, root, "documents").select("doc_id", "text"), path,
                 tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_tokens(spark, path)
