"""Exports read back losslessly; files that do not parse are quarantined."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearthgrid import HK
from hearthgrid.sources import documents as D

from conftest import spark_rows


def test_home_documents_round_trip(spark, sf0001, tmp_path):
    homes = spark.read.parquet(f"{sf0001}/homes.parquet")
    ra = spark.read.parquet(f"{sf0001}/role_assignments.parquet")
    written = D.export_home_documents(homes, ra, str(tmp_path))
    n_homes = homes.select(*HK).distinct().count()
    assert written.count() == 3 * n_homes
    manifests = D.scan_manifests(spark, str(tmp_path))
    latest = D.latest_home_rows(homes)
    want = latest.select(F.when(F.col("is_demo"), "demo").otherwise(F.col("tenant_id")),
                         "home_id", "creation_status")
    assert spark_rows(manifests.select("tenant_id", "home_id", "creation_status")) == \
        spark_rows(want)
    statements, rejects = D.scan_jsonld(spark, str(tmp_path))
    assert rejects.count() == 0
    agents = statements.filter(F.col("predicate").endswith("#assignedAgent"))
    assert spark_rows(agents.select("object")) == \
        spark_rows(ra.filter(F.col("agent").isNotNull()).select("agent"))


def test_bundles_validate_and_reject(spark, sf0001, tmp_path):
    import datetime as dt
    import zipfile

    from hearthgrid.sources import bundles as B

    homes = spark.read.parquet(f"{sf0001}/homes.parquet")
    nodes = spark.read.parquet(f"{sf0001}/nodes.parquet")
    links = spark.read.parquet(f"{sf0001}/links.parquet")
    ra = spark.read.parquet(f"{sf0001}/role_assignments.parquet")
    quotas = spark.read.parquet(f"{sf0001}/tier_quotas.parquet")
    at = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    written = B.export_bundles(homes, nodes, links, ra, str(tmp_path), at).collect()
    assert len(written) == homes.select(*HK).distinct().count()
    one = tmp_path / written[0].path
    tampered = tmp_path / "tx" / "tampered.zip"
    tampered.parent.mkdir()
    with zipfile.ZipFile(one) as src, zipfile.ZipFile(tampered, "w") as dst:
        for info in src.infolist():
            data = src.read(info)
            if info.filename == "manifest.json":
                data = data.replace(b'"aboxVersion":"1.2.0"', b'"aboxVersion":"1.10.0"')
            dst.writestr(info.filename, data)
    (tmp_path / "tx" / "junk.zip").write_bytes(b"not an archive")  # made-up broken upload
    unsafe = tmp_path / "tx" / "unsafe.zip"
    with zipfile.ZipFile(unsafe, "w") as z:  # made-up archive escaping its folder
        z.writestr("../evil.txt", "x")
    members, rejects = B.unpack(spark, str(tmp_path))
    verdicts = {r.bundle_path.rsplit("/", 1)[-1]: r for r in
                B.validate_bundles(members, rejects, quotas).collect()}
    assert not verdicts["junk.zip"].valid and not verdicts["unsafe.zip"].valid
    assert verdicts["unsafe.zip"].failed == ["unsafe member path"]
    t = verdicts["tampered.zip"]
    assert not t.valid and t.failed == ["checksum_ok"] and t.version_ok
    originals = [r for k, r in verdicts.items() if k not in ("junk.zip", "unsafe.zip",
                                                              "tampered.zip")]
    bad = [r for r in originals if not (r.checksum_ok and r.has_manifest and r.documents_parse)]
    assert bad == []


def test_multi_line_jsonld_document(spark, tmp_path):
    import json

    home = tmp_path / "t1" / "H1"
    home.mkdir(parents=True)
    # A made-up, pretty-printed home document spread over many lines.
    doc = {"@id": "urn:home:H1", "@type": "RealEstate", "name": "Maison"}
    (home / "home.jsonld").write_text(json.dumps(doc, indent=2))
    statements, rejects = D.scan_jsonld(spark, str(tmp_path))
    assert rejects.count() == 0
    rows = {(r.subject, r.object) for r in statements.collect()}
    assert ("urn:home:H1", "Maison") in rows
