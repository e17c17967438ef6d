"""Documents as the platform and its editor write them; all are made up for
the tests."""

from __future__ import annotations

import json

import pytest
from hearthgrid.sources import documents as D

PREFIXES = "@prefix dhc: <urn:v#> .\nPREFIX rdfs: <urn:r#>\n@prefix in: <urn:i:> .\n"


def test_prefixed_names_and_null_text_in_jsonld(spark, tmp_path):
    home = tmp_path / "t" / "H"
    home.mkdir(parents=True)
    (home / "home.jsonld").write_text(json.dumps({
        "@id": "urn:home:H", "@type": "dhc:RealEstate", "name": "null", "locality": None,
        "adminRegion": "Bayern", "dhc:formattedAddress": "Platz 1",
        "assignedRole": {"@id": "dhc:Role_Owner"}}))
    (home / "roles.jsonld").write_text("{broken")
    statements, rejects = D.scan_jsonld(spark, str(tmp_path))
    assert {(r.predicate.split("#")[-1], r.object) for r in statements.collect()} == {
        ("rdf:type", D.VOCAB + "RealEstate"), ("name", "null"), ("adminRegion", "Bayern"),
        ("formattedAddress", "Platz 1"), ("assignedRole", D.VOCAB + "Role_Owner")}
    assert [r.path.endswith("roles.jsonld") for r in rejects.collect()] == [True]
