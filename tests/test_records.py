"""Record exports load back exactly; broken lines are quarantined."""

from __future__ import annotations

from hearthgrid.sources import records as R

from conftest import spark_rows


def test_home_and_catalogue_records_round_trip(spark, sf0001, odd, tmp_path):
    for root in (sf0001, odd):
        for kind, table in (("home", "homes"), ("catalog_item", "catalog_items")):
            df = spark.read.parquet(f"{root}/{table}.parquet")
            out = str(tmp_path / root.rsplit("/", 1)[-1] / kind)
            R.export_records(df, kind, out)
            records, rejects = R.scan_records(spark, out, kind)
            assert rejects.count() == 0
            assert spark_rows(records) == spark_rows(df.select(*records.columns))


def test_design_records_round_trip(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/home_events.parquet")
    saves = (events.filter("kind = 'save'")
             .selectExpr("tenant_id", "home_id", "version AS design_version",
                         "ts AS saved_at", "user_id AS saved_by").distinct())
    R.export_records(saves, "design", str(tmp_path / "design"))
    records, rejects = R.scan_records(spark, str(tmp_path / "design"), "design")
    assert rejects.count() == 0
    assert spark_rows(records) == spark_rows(saves)


def test_broken_lines_and_missing_keys(spark, tmp_path):
    # Made-up export lines: one good, one cut, one without its key.
    (tmp_path / "part-0.json").write_text("\n".join([
        '{"Item":{"item_id":{"S":"i1"},"title":{"S":"Plug"},"version":{"S":"1.2.0"},'
        '"compatible_classes":{"L":[{"S":"Socket"}]},"is_actor":{"BOOL":true},'
        '"region":{"NULL":true}}}',
        '{"Item":{"item_id":{"S":"i2"},',
        '{"Item":{"title":{"S":"No key"}}}',
    ]))
    records, rejects = R.scan_records(spark, str(tmp_path), "catalog_item")
    got = records.collect()
    assert [(r.item_id, r.title, r.compatible_classes, r.is_actor, r.region, r.standards)
            for r in got] == [("i1", "Plug", ["Socket"], True, None, None)]
    assert rejects.count() == 2
