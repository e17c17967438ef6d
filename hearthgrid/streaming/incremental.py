"""Per-home incremental recomputation for event streams.

Events and results are tables in buckets of homes. Each micro-batch
(``foreachBatch``):

1. keeps the batch's events that the event store has not seen (by
   ``event_id``, in the buckets of the batch's homes), so redelivered and
   replayed rows count once, and appends them to the store;
2. recomputes the result of every home the batch touched from that home's
   whole stored log, with the batch operator;
3. rewrites the buckets of these homes: their other homes carry over,
   touched homes are replaced, so a fixed violation disappears.

A batch reads and writes only the buckets of its homes. Commits are named
after the batch, so a batch that already committed is skipped on replay, and
what a stopped attempt left behind is not read. The streaming checkpoint
records source progress; store and results lie under the same shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthgrid import HK
from hearthgrid.session import storage_root
from hearthgrid.sources import fs
from hearthgrid.sources.buckets import BucketedTable, buckets_of


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job over one source: checkpoint, event store, results."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/streams/{job}/{digest}"


class HomeRecompute:
    """The ``foreachBatch`` function of one incremental job."""

    def __init__(self, folder: str, select: Callable[[DataFrame], DataFrame],
                 recompute: Callable[[DataFrame, DataFrame], DataFrame], result_schema: str):
        self.folder = folder
        self.select = select
        self.recompute = recompute
        self.result_schema = result_schema

    @property
    def store(self) -> str:
        return f"{self.folder}/events"

    @property
    def results(self) -> str:
        return f"{self.folder}/results"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, run_id = batch.sparkSession, f"batch-{batch_id:012d}"
        results = BucketedTable(spark, self.results, self.result_schema)
        if results.has(run_id):
            return
        events = self.select(batch)
        store = BucketedTable(spark, self.store, events.schema)
        if not store.has(run_id):
            append_unseen(store, events, run_id)
        touched = store.written_by(run_id).select(*HK).distinct()
        buckets = buckets_of(touched)
        log = store.read(buckets).join(touched, list(HK), "left_semi")
        kept = results.read(buckets).join(touched, list(HK), "left_anti")
        fresh = self.recompute(log, touched).select(*kept.columns)
        results.replace(kept.unionByName(fresh), run_id, buckets)


def append_unseen(store: BucketedTable, events: DataFrame, run_id: str,
                  change: Callable[[DataFrame], DataFrame] = lambda fresh: fresh) -> None:
    """Appends those events whose ID the store lacks, each once, after
    ``change``. A repeated event names the same home each time."""
    buckets = buckets_of(events)
    seen = store.read(buckets).select("event_id")
    store.append(change(events.dropDuplicates(["event_id"]).join(seen, "event_id", "left_anti")), run_id, buckets)


def event_stream(spark: SparkSession, source: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a folder of Parquet event files, or over one file."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_file(spark, source):
        # A one-file glob: the file source treats a plain path as the
        # folder to list, and a glob as the set of files to read.
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.load(source)


def run_available(spark: SparkSession, source: str, schema: str, job: str,
                  select: Callable[[DataFrame], DataFrame],
                  recompute: Callable[[DataFrame, DataFrame], DataFrame],
                  result_schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available at ``source`` (Parquet files of events)
    and return the committed result. Rerunning resumes from the checkpoint."""
    folder = stream_folder(spark, job, source)
    stream = event_stream(spark, source, schema, max_files_per_trigger)
    handler = HomeRecompute(folder, select, recompute, result_schema)
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return BucketedTable(spark, handler.results, result_schema).read()
