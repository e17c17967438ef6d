"""Tables that change by bucket: a commit writes the buckets it touches.

Homes are dealt over a fixed number of buckets by their key. Each commit
writes one new folder with a part for each bucket it has rows of, and then a
manifest that names, for every bucket, the folders that hold it now. Buckets
that a commit leaves alone keep their folders, so a change costs what its
buckets hold, not what the table holds. Nothing is overwritten: readers
follow the latest manifest, and what a stopped attempt leaves is never read.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthgrid import HK
from hearthgrid.sources import fs

BUCKETS = 64
#: Folders a bucket may have before its next commit merges them.
MOST_FOLDERS = 16
_BUCKET = "_bucket"


def bucket() -> Column:
    return F.pmod(F.xxhash64(*HK), F.lit(BUCKETS)).cast("int")


def buckets_of(df: DataFrame) -> list[int]:
    """The buckets that hold the homes of ``df``."""
    return sorted(r[0] for r in df.select(bucket()).distinct().collect())  # at most BUCKETS


class BucketedTable:
    """A table under ``path`` whose rows carry the home key."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.path, self.schema = spark, path, schema

    def _commits(self) -> list[str]:
        return fs.list_names(self.spark, f"{self.path}/_manifests")

    def _manifest(self, name: str) -> dict:
        return json.loads(fs.read_text(self.spark, f"{self.path}/_manifests/{name}"))

    def _folders(self) -> dict[str, list[str]]:
        commits = self._commits()
        return self._manifest(commits[-1])["buckets"] if commits else {}

    def _load(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{p}" for p in parts))

    def has(self, run_id: str) -> bool:
        return any(name.endswith(f"--{run_id}.json") for name in self._commits())

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or of the given ones."""
        return self._load([f"{folder}/{_BUCKET}={b}" for b, folders in self._folders().items()
                           if buckets is None or int(b) in buckets for folder in folders])

    def written_by(self, run_id: str) -> DataFrame:
        """The rows that a committed run wrote."""
        name, = (n for n in self._commits() if n.endswith(f"--{run_id}.json"))
        done = self._manifest(name)
        return self._load([f"{done['folder']}/{_BUCKET}={b}" for b, folders in done["buckets"].items()
                           if done["folder"] in folders])

    def replace(self, df: DataFrame, run_id: str, buckets: list[int]) -> None:
        """Commits ``df`` as the whole content of ``buckets``."""
        self._commit(df, run_id, {b: f for b, f in self._folders().items() if int(b) not in buckets})

    def append(self, df: DataFrame, run_id: str, buckets: list[int]) -> None:
        """Commits ``df``, whose rows lie in ``buckets``, beside what they
        hold; buckets of many folders are merged."""
        folders = self._folders()
        worn = [b for b in buckets if len(folders.get(str(b), [])) >= MOST_FOLDERS]
        if worn:
            df = df.unionByName(self.read(worn))
        self._commit(df, run_id, {b: f for b, f in folders.items() if int(b) not in worn})

    def _commit(self, df: DataFrame, run_id: str, kept: dict[str, list[str]]) -> None:
        folder = f"{run_id}.{uuid.uuid4().hex[:8]}"
        (df.withColumn(_BUCKET, bucket()).hint("rebalance", _BUCKET)
         .write.partitionBy(_BUCKET).parquet(f"{self.path}/{folder}"))
        buckets = {b: list(f) for b, f in kept.items()}
        for name in fs.list_names(self.spark, f"{self.path}/{folder}"):
            if name.startswith(f"{_BUCKET}="):
                buckets.setdefault(name.split("=")[1], []).append(folder)
        fs.write_text(self.spark, f"{self.path}/_manifests/{len(self._commits()):012d}--{run_id}.json",
                      json.dumps({"folder": folder, "buckets": buckets}))
