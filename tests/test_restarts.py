"""Streams after a stop in the middle of a write, late alerts, and small
rules about names, escapes, corrections and times. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearthgrid.operators import events as E
from hearthgrid.operators.homes import home_name
from hearthgrid.operators.lifecycle import correct_addresses
from hearthgrid.streaming import jobs as J
from hearthgrid.streaming.incremental import stream_folder

from conftest import spark_rows

START = dt.datetime(2024, 3, 1, 10)


def event(i: int, kind: str, minutes: float, **more) -> tuple:
    ts = START + dt.timedelta(minutes=minutes)
    row = {"event_id": i, "tenant_id": "t", "home_id": "h", "ts": ts, "kind": kind, "ingested_at": ts} | more
    names = [c.split()[0] for c in J.HOME_EVENTS_SCHEMA.split(", ")]
    return tuple(row.get(n) for n in names)


def test_stream_goes_on_after_a_stop_during_a_write(spark, tmp_path):
    source = f"{tmp_path}/events"
    log = spark.createDataFrame([event(i, "edit", i, payload=str(i)) for i in range(6)], J.HOME_EVENTS_SCHEMA)
    log.coalesce(1).write.parquet(source)
    folder = stream_folder(spark, "debounce_edits", source)
    # What a stopped first attempt leaves: part of the events and results,
    # without a commit marker.
    half = log.where("event_id < 3")
    for table in ("events", "results"):
        half.write.parquet(f"{folder}/{table}/batch-000000000000")
        half.write.parquet(f"{folder}/{table}/batch-000000000000.attempt-0")
    got = J.debounce_edits_stream(spark, source)
    assert spark_rows(got) == spark_rows(E.debounce_edits(E.events_of(log, "edit", "payload")))


def test_late_and_repeated_alerts_are_routed_once(spark, tmp_path):
    source = f"{tmp_path}/alerts"
    roles = spark.createDataFrame(
        [("t", "h", "r", "ann", "Owner", "urn:home:h", "active", None, None)],
        "tenant_id string, home_id string, iri string, agent string, role string, context string, "
        "status string, valid_from timestamp, valid_to timestamp")

    def deliver(*rows):
        spark.createDataFrame(list(rows), J.HOME_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)

    alert = {"context": "urn:home:h", "responsible_role": "Owner"}
    deliver(event(1, "alert", 0, **alert), event(2, "alert", 9000, **alert))
    assert J.route_alerts_stream(spark, source, roles).count() == 2
    deliver(event(1, "alert", 0, **alert), event(3, "alert", 1, **alert))
    got = J.route_alerts_stream(spark, source, roles)
    assert sorted((r.event_id, r.agent) for r in got.collect()) == [(1, "ann"), (2, "ann"), (3, "ann")]


def test_lock_times_do_not_depend_on_the_session_zone(spark):
    log = spark.createDataFrame(
        [event(1, "lock", 0, user_id="u", action="lock"), event(2, "lock", 5, user_id="u", action="cancel")],
        J.HOME_EVENTS_SCHEMA)
    micros = log.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        got = E.audit_lock_sessions(log).select(F.unix_micros("start_ts"), F.unix_micros("end_ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == tuple(micros)


@pytest.mark.parametrize("street, number, expected", [
    ("Rue X", "5", "Rue X 5"), ("Rue X", None, "ID"), (None, "5", "ID"), (" ", "5", "ID")])
def test_home_name_needs_street_and_number(spark, street, number, expected):
    df = spark.createDataFrame([(None, street, number)], "name string, street string, number string")
    assert df.select(home_name(F.col("name"), F.col("street"), F.col("number"), F.lit("ID"))).first()[0] == expected


def test_archived_homes_stay_closed(spark):
    homes = spark.createDataFrame([("t", f"FR-75001-RUE{n}-01", s) for n, s in (
        (1, "draft"), (2, "active"), (3, "archived"))], "tenant_id string, home_id string, creation_status string")
    fixes = homes.select("tenant_id", "home_id", F.lit("FR").alias("country"), F.lit("69001").alias("postal_code"),
                         F.lit("Rue Haute").alias("street_name"), F.lit("7").alias("street_number"))
    got = correct_addresses(homes, fixes, START).collect()
    assert sorted((r.old_home_id[-4], r.action) for r in got) == [("1", "rekeyed"), ("2", "archived"), ("2", "created")]
