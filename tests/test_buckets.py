"""Tables that change by bucket, and streams that write to them. All rows
are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearthgrid.operators import events as E
from hearthgrid.sources import buckets, fs
from hearthgrid.sources.buckets import BucketedTable, buckets_of
from hearthgrid.streaming import jobs as J
from hearthgrid.streaming.incremental import stream_folder

from conftest import spark_rows

ROW = "tenant_id string, home_id string, n int"


def homes(spark, numbers, n=0):
    return spark.createDataFrame([("t", f"h{i}", n) for i in numbers], ROW)


def parts(spark, table: str) -> dict[str, int]:
    """Bucket folders written by each commit."""
    return {f.split(".")[0]: sum(n.startswith("_bucket=") for n in fs.list_names(spark, f"{table}/{f}"))
            for f in fs.list_names(spark, table) if f != "_manifests"}


def test_a_change_of_one_home_writes_one_bucket(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/t", ROW)
    assert table.read().count() == 0
    table.replace(homes(spark, range(500)), "first", list(range(buckets.BUCKETS)))
    one = buckets_of(homes(spark, [7]))
    others = table.read(one).where("home_id <> 'h7'")
    table.replace(others.unionByName(homes(spark, [7], 5)), "second", one)
    assert parts(spark, table.path) == {"first": buckets.BUCKETS, "second": 1}
    assert table.read().groupBy("n").count().orderBy("n").collect() == [(0, 499), (5, 1)]
    # A bucket may become empty, and a stopped attempt is not read.
    table.replace(homes(spark, []), "third", one)
    homes(spark, range(9)).withColumn("_bucket", F.lit(one[0])).write.partitionBy("_bucket").parquet(f"{table.path}/x")
    assert table.read(one).count() == 0 and table.has("third") and not table.has("x")


def test_appends_merge_worn_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "MOST_FOLDERS", 3)
    table = BucketedTable(spark, f"{tmp_path}/t", ROW)
    for n in range(5):
        table.append(homes(spark, [1], n), f"run-{n}", buckets_of(homes(spark, [1])))
    assert sorted(r.n for r in table.read().collect()) == [0, 1, 2, 3, 4]
    assert [len(f) for f in table._folders().values()] == [2]


def test_a_batch_writes_the_buckets_of_its_homes(spark, tmp_path):
    names = [c.split()[0] for c in J.HOME_EVENTS_SCHEMA.split(", ")]
    source, start = f"{tmp_path}/edits", dt.datetime(2024, 3, 1)

    def deliver(*events):
        rows = [{"event_id": i, "tenant_id": "t", "home_id": f"h{home}", "ts": start + dt.timedelta(seconds=second),
                 "kind": "edit", "payload": str(i)} for i, home, second in events]
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], J.HOME_EVENTS_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(source)

    deliver(*((i, i, 0) for i in range(300)))
    J.debounce_edits_stream(spark, source)
    deliver((1000, 7, 60), (7, 7, 0))  # a new edit and a repeated one
    got = J.debounce_edits_stream(spark, source)
    log = spark.read.schema(J.HOME_EVENTS_SCHEMA).parquet(source)
    assert spark_rows(got) == spark_rows(E.debounce_edits(E.events_of(log, "edit", "payload")))
    folder = stream_folder(spark, "debounce_edits", source)
    for table in ("events", "results"):
        first, second = sorted(parts(spark, f"{folder}/{table}").items())
        assert first[1] > 50 and second[1] == 1
