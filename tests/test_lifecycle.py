"""Vocabulary checks, typed tables, labels, change detection and re-keying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearthgrid.operators import lifecycle as L

NODES = ("tenant_id string, home_id string, node_id string, class string, design_view string, "
         "properties map<string,string>")
LINKS = "tenant_id string, home_id string, source string, target string, predicate string"


def test_changed_homes_reasons(spark):
    nodes = spark.createDataFrame([("t", "a", "n", "Space", "spatial", {}),
                                   ("t", "b", "n", "Space", "spatial", {})], NODES)
    links = spark.createDataFrame([("t", "a", "n", "m", "locatedIn")], LINKS)
    first = L.home_fingerprints(nodes, links).withColumn("version", F.lit("1"))
    assert L.changed_homes(first.drop("version"), first, "1").count() == 0
    nodes2 = spark.createDataFrame([("t", "a", "n", "Area", "spatial", {}),
                                    ("t", "c", "n", "Space", "spatial", {})], NODES)
    now = L.home_fingerprints(nodes2, links)
    got = {r.home_id: r.reason for r in L.changed_homes(now, first, "1").collect()}
    assert got == {"a": "content", "b": "removed", "c": "new"}
    assert {r.reason for r in L.changed_homes(first.drop("version"), first, "2").collect()} \
        == {"version"}


def test_rewrite_iri_respects_delimiters(spark):
    df = spark.createDataFrame([("urn:home:FR-1-A1-10",), ("urn:home:FR-1-A1-10/space-1",),
                                ("urn:home:FR-1-A1-100/space-1",), ("FR-1-A1-10 note",)],
                               "v string")
    got = [r.v for r in df.select(L.rewrite_iri(F.col("v"), F.lit("FR-1-A1-10"),
                                                F.lit("FR-1-A1-11")).alias("v")).collect()]
    assert got == ["urn:home:FR-1-A1-11", "urn:home:FR-1-A1-11/space-1",
                   "urn:home:FR-1-A1-100/space-1", "FR-1-A1-10 note"]


def test_correct_addresses_draft_and_active(spark):
    homes = spark.createDataFrame([
        ("t", "FR-75001-RUE8-01", "draft"), ("t", "FR-75002-PAI15-01", "active"),
        ("t", "FR-75003-NEU1-01", "active")],
        "tenant_id string, home_id string, creation_status string")
    fixes = spark.createDataFrame([
        ("t", "FR-75001-RUE8-01", "FR", "75009", "Rue de la Paix", "15"),
        ("t", "FR-75002-PAI15-01", "FR", "75003", "Rue Neuve", "1"),
        ("t", "FR-75003-NEU1-01", "FR", "75003", "Rue Neuve", "1")],
        "tenant_id string, home_id string, country string, postal_code string, "
        "street_name string, street_number string")
    got = {(r.old_home_id, r.home_id, r.action) for r in
           L.correct_addresses(homes, fixes, dt.datetime(2024, 7, 1)).collect()}
    assert got == {("FR-75001-RUE8-01", "FR-75009-PAI15-01", "rekeyed"),
                   ("FR-75002-PAI15-01", "FR-75002-PAI15-01", "archived"),
                   ("FR-75002-PAI15-01", "FR-75003-NEU1-02", "created")}
