"""Running counts equal a per-group window, also when one group holds
most rows and is split over several tasks."""

from __future__ import annotations

import random

from pyspark.sql import functions as F


def test_debounce_of_a_hot_home_split_over_tasks(spark):
    import datetime as dt

    from hearthgrid.operators.events import debounce_edits

    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    rows, t = [], base
    for i in range(4000):
        # Gaps around the 500 ms limit, including exactly 500 ms.
        t += dt.timedelta(milliseconds=rnd.choice([100, 300, 500, 501, 2000]))
        rows.append(("t", "hot", i, t, f"p{i}"))
    for i in range(300):
        rows.append(("t", f"h{i % 30}", 10_000 + i,
                     base + dt.timedelta(milliseconds=700 * (i // 30)), f"q{i}"))
    df = spark.createDataFrame(rows, "tenant_id string, home_id string, event_id long, "
                                     "ts timestamp, payload string")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        pieces = (df.repartitionByRange("tenant_id", "home_id", "ts", "event_id")
                  .filter(F.col("home_id") == "hot")
                  .select(F.spark_partition_id()).distinct().count())
        got = sorted((r.home_id, r.n_edits, r.last_event_id)
                     for r in debounce_edits(df).collect())
    finally:
        spark.conf.set(key, "true")
    assert pieces > 1
    want = []
    for home in {r[1] for r in rows}:
        evs = sorted((r for r in rows if r[1] == home), key=lambda r: (r[3], r[2]))
        burst = [evs[0]]
        for prev, cur in zip(evs, evs[1:]):
            if cur[3] - prev[3] > dt.timedelta(milliseconds=500):
                want.append((home, len(burst), burst[-1][2]))
                burst = []
            burst.append(cur)
        want.append((home, len(burst), burst[-1][2]))
    assert got == sorted(want)
