"""Written intermediate tables and bounded key filters."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.session import run_folder

#: Bits of a key filter: 8 MiB, however many keys it holds.
FILTER_BITS = 1 << 26


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later
    steps neither repeat its work nor lose it with an executor."""
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A bit table of fixed size that holds every value of ``key``.

    It spares rows that match no key a shuffle; a join afterwards drops
    the few that pass by chance. With far more keys than bits it lets all
    rows pass.
    """
    slot = F.col(key).bitwiseAND(FILTER_BITS - 1)
    words = (keys.where(F.col(key).isNotNull())
             .select(F.shiftright(slot, 6).cast("int").alias("word"),
                     F.expr(f"shiftleft(1L, int({key} & 63))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def in_filter(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the int64 ``keys`` may be in the filter."""
    slot = keys & (FILTER_BITS - 1)
    return (table[slot >> 6] >> (slot & 63)) & 1 == 1


def row_key(*columns: str) -> Column:
    """64-bit key of a row's identifying columns."""
    return F.xxhash64(*columns)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few given rows, made without Python workers."""
    names = [column.split()[0] for column in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))
