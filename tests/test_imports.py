"""Homes that come in from bundles and local stores keep their data and get
IDs of their own."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F
from hearthgrid.operators import lifecycle as L
from hearthgrid.sources import bundles as B

from conftest import spark_rows

KEYS = "import_id string, tenant_id string, home_id string"
NEW, OLD = "FR-75001-RUE8-01", "FR-75002-PAI15-01"


def test_promotion_renames_only_clashing_homes(spark):
    local = spark.createDataFrame(
        [("t", NEW, "flat"), ("t", NEW, "flat, saved again"), ("t", OLD, "shop")],
        "tenant_id string, home_id string, description string")
    stored = spark.createDataFrame([("t", OLD)], "tenant_id string, home_id string")
    users = spark.createDataFrame([("t", ["grp-standard"], "signed_in", None)],
                                  "user_id string, groups array<string>, auth_state string, "
                                  "show_demo boolean")
    nodes = spark.createDataFrame([("t", NEW, "space-1"), ("t", OLD, "space-1")],
                                  "tenant_id string, home_id string, node_id string")
    links = spark.createDataFrame([], "tenant_id string, home_id string, source string, target string")
    promoted, _, moved, _ = L.promote_to_cloud(local, stored, users, nodes, links)
    assert {(r.home_id, r.description) for r in promoted.collect()} == {
        (NEW, "flat"), (NEW, "flat, saved again"),
        ("FR-75002-PAI15-02", f"shop (promoted from {OLD})")}
    assert sorted(r.home_id for r in moved.collect()) == [NEW, "FR-75002-PAI15-02"]


def test_imported_home_equals_exported_and_binary_members_pass(spark, sf0001, tmp_path):
    tables = {t: spark.read.parquet(f"{sf0001}/{t}.parquet")
              for t in ("homes", "nodes", "links", "role_assignments", "tier_quotas")}
    homes = tables["homes"].filter("not is_demo").dropDuplicates(["tenant_id", "home_id"]).cache()
    at = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    written = B.export_bundles(homes, tables["nodes"], tables["links"],
                               tables["role_assignments"], str(tmp_path), at).collect()
    # A made-up photo, and a made-up home document that is not UTF-8.
    for name, member in (("photo", "plans/photo.jpg"), ("latin", "home.jsonld")):
        broken = tmp_path / "tx" / f"{name}.zip"
        broken.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(tmp_path / written[0].path) as src, zipfile.ZipFile(broken, "w") as dst:
            for info in src.infolist():
                if info.filename != member:
                    dst.writestr(info.filename, src.read(info))
            dst.writestr(member, b"\xff\xd8\xff\xe0")
    members, rejects = B.unpack(spark, str(tmp_path))
    verdicts = B.validate_bundles(members, rejects, tables["tier_quotas"]).cache()
    by_name = {r.bundle_path.rsplit("/", 1)[-1]: r for r in verdicts.collect()}
    assert by_name["photo.zip"].documents_parse and by_name["photo.zip"].has_manifest
    assert not by_name["latin.zip"].documents_parse and not by_name["latin.zip"].valid

    columns = ["tenant_id", "home_id", "iri", "name", "preferred_language", "country", "postal_code",
               "street_name", "street_number", "locality", "latitude", "longitude",
               "place_id_provider", "geocode_verified", "creation_status", "created_by"]
    times = [F.date_trunc("millisecond", c).alias(c) for c in ("created_at", "updated_at")]
    place = F.nullif("place_id", F.lit("")).alias("place_id")
    got = B.imported_homes(members, verdicts).filter("tenant_id <> 'tx'")
    want = homes.join(got.select("tenant_id", "home_id"), ["tenant_id", "home_id"], "left_semi")
    assert got.count() > 0
    assert spark_rows(got.select(*columns, place, *times)) == \
        spark_rows(want.select(*columns, place, *times))

    # Kept under its ID, a home has its whole graph and all roles.
    same = got.select("bundle_path", "tenant_id", "home_id", F.col("home_id").alias("incoming_home_id"))
    for name, loaded in zip(("nodes", "links", "role_assignments"), B.imported_graphs(members, same)):
        stored = tables[name].join(same, ["tenant_id", "home_id"], "left_semi")
        if name == "links":
            stored = stored.distinct()
        # Documents hold times in milliseconds.
        columns = [F.date_trunc("millisecond", c).alias(c) if c.startswith("valid_") else c
                   for c in stored.columns]
        assert loaded.count() > 0
        assert spark_rows(loaded.select(*stored.columns)) == spark_rows(stored.select(*columns))
    moved = same.withColumn("home_id", F.lit("FR-00000-NEW1-01"))
    _, _, roles = B.imported_graphs(members, moved)
    assert roles.where("context like '%FR-00000-NEW1-01%'").count() == roles.where("context is not null").count()
