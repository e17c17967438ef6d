"""Readers for the fleet tables stored as Parquet.

Each table lives at ``{root}/{name}.parquet`` (a file or a folder of
part files). Readers never infer anything beyond the Parquet schema, so
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLEET_TABLES = (
    "addresses", "homes", "users", "role_assignments", "nodes", "links",
    "circuits", "equipment", "catalog_items", "capabilities", "tier_quotas",
    "home_events", "home_files", "vocabulary", "panel_slots", "board_panels",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One fleet table by name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Fleet:
    """Lazy access to the tables under one root: ``Fleet(spark, root).homes``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FLEET_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
