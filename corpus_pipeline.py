"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, as written to
storage, and returns documents again; the last returns packed pieces.
Further columns pass through, whatever their names. Null texts count as
empty, and a table without rows yields one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.llm.jobs import MIX_PATH, MIX_WEIGHTS, tokenizer_path
from hearthgrid.llm.mixing import mix
from hearthgrid.llm.neardup import near_duplicates
from hearthgrid.llm.packing import pack
from hearthgrid.llm.qualityrules import judge
from hearthgrid.llm.secrets import find_secrets, masked
from hearthgrid.llm.stored import written
from hearthgrid.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    rows = docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))
    return judge(rows, read_table(spark, root, "labels"), carry="row").where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each near-duplicate group and one of each
    repeated row."""
    kept = near_duplicates(docs.select("doc_id", "text")).where("kept").select(
        F.col("doc_id").alias("_id")).distinct()
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces passwords, keys and tokens by their kind; keeps all rows."""
    found = find_secrets(docs.select("doc_id", "text", F.struct("*").alias("row")))
    text = F.when(F.size("secrets") > 0, masked(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    return (found.select("row.*", text.alias("_masked"))
            .withColumns({"text": F.col("_masked"),
                          "n_chars": F.when(F.col("_masked") == F.col("text"), F.col("n_chars"))
                          .otherwise(F.length("_masked").cast("long"))})
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents of sources below their weight, up to once more.
    Every document stays at least once."""
    rows = docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("row"))
    return mix(rows, MIX_PATH, MIX_WEIGHTS, budget=1.2, least_epochs=1, most_epochs=2).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenises the documents and packs them into sequences of 1024."""
    return pack(docs.select("doc_id", "text"), tokenizer_path("byte_bpe_50k.tiktoken"),
                {"<|endoftext|>": 50256}, capacity=1024, end_id=2)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"pipeline/{name.replace(' ', '-')}")
    return docs
