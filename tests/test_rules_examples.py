"""Passing, failing, boundary and missing-value rows for the rules."""

from __future__ import annotations

from decimal import Decimal

import pytest

from hearthgrid import rules
from hearthgrid.operators import access as A
from hearthgrid.operators import compliance as C
from hearthgrid.operators import roles as R

HOMES = "tenant_id string, home_id string, country string, creation_status string"
CIRCUITS = ("tenant_id string, home_id string, node_id string, class string, board_id string, "
            "circuit_type string, max_points int, rated_current decimal(18,6), "
            "cross_section decimal(18,6), wiring string, phase int")
NODES = ("tenant_id string, home_id string, node_id string, class string, design_view string, "
         "properties map<string,string>")
LINKS = "tenant_id string, home_id string, source string, target string, predicate string"


def d(x):
    return None if x is None else Decimal(str(x))


@pytest.fixture()
def homes(spark):
    return spark.createDataFrame([
        ("t", "fr", "FR", "draft"), ("t", "ch", "CH", "active"), ("t", "de", " de ", "draft"),
        ("u", "fr", "GB", "active"),
    ], HOMES)


def circuit(home, node, ctype, points=8, amps=10, section=1.5, cls="Circuit", wiring=None,
            phase=1, tenant="t"):
    return (tenant, home, node, cls, "board-1", ctype, points, d(amps), d(section), wiring, phase)


def test_active_norms(spark, homes):
    sel = spark.createDataFrame([("t", "ch", "nfc15100")], "tenant_id string, home_id string, "
                                                            "norm_id string")
    got = {tuple(r) for r in C.active_norms(homes, sel).collect()}
    assert got == {("t", "fr", "nfc14100"), ("t", "fr", "nfc15100"),
                   ("t", "ch", "nfc14100"), ("t", "ch", "nfc15100"),
                   ("t", "de", "din-vde-0100"), ("u", "fr", "bs7671")}


def test_gap_report_vectors(spark, homes):
    circuits = spark.createDataFrame([
        circuit("fr", "ok", "Lighting"),
        circuit("fr", "many", "Lighting", points=12),
        circuit("fr", "edge", "Socket", points=8, amps=16, section=1.5),
        circuit("fr", "thin", "Socket", amps=None, section=1.0),
        circuit("fr", "untyped", None, points=99),
        circuit("de", "sock", "Socket", points=30, amps=32),
        circuit("de", "light", "Lighting", points=30, amps=16),
        circuit("ch", "light", "Lighting", points=30),
        circuit("fr", "many", "Lighting", points=12, tenant="u"),
    ], CIRCUITS)
    got = {(r.tenant_id, r.home_id, r.node_id, r.norm_id, r.path, r.actual, r.bound_kind)
           for r in C.gap_report(circuits, C.active_norms(homes)).collect()}
    assert got == {("t", "fr", "many", "nfc15100", "maxPoints", d("12.000000"), "max"),
                   ("t", "fr", "thin", "nfc15100", "crossSection", d("1.000000"), "min"),
                   ("t", "de", "light", "din-vde-0100", "ratedCurrent", d("16.000000"), "max")}


def test_release_impact_and_version_check(spark, homes):
    circuits = spark.createDataFrame([circuit("fr", "s", "Socket", points=12, amps=20)],
                                     CIRCUITS)
    norms = C.active_norms(homes)
    got = {(r.node_id, r.path, r.change) for r in
           C.release_impact(circuits, norms, rules.RULES_V2, rules.RULES_V2_1).collect()}
    assert got == {("s", "maxPoints", "cleared"), ("s", "ratedCurrent", "cleared")}
    with pytest.raises(ValueError):
        C.release_impact(circuits, norms, rules.RULES_V2, rules.RuleSet("3.0.0"))


def test_v1_checks(spark, homes):
    circuits = spark.createDataFrame([
        circuit("fr", "l-ok", "Lighting", amps=10, section=1.5),
        circuit("fr", "l-16", "Lighting", amps=16, section=None, wiring=" 3g1.5 "),
        circuit("fr", "sub", None, cls="CircuitLighting", amps=16, section=1.0),
        circuit("fr", "ded", "DedicatedAppliance", points=None, amps=25, section=None,
                wiring="NYM 3x2,5"),
        circuit("fr", "nullamps", "Socket", amps=None, section=None),
        circuit("de", "l-16", "Lighting", amps=16, section=1.0),
    ], CIRCUITS)
    norms = C.active_norms(homes)
    prot = {(r.node_id, r.rated_current) for r in
            C.check_protection_sizing(circuits, norms).collect()}
    assert prot == {("l-16", d("16.000000")), ("ded", d("25.000000"))}
    sect = {(r.node_id, r.section, r.min_section) for r in
            C.check_cross_section(circuits, norms).collect()}
    assert sect == {("sub", d("1.000000"), d("1.500000")),
                    ("l-16", d("1.500000"), d("2.500000"))}
    equipment = spark.createDataFrame(
        [("t", "fr", f"e{i}", "ded") for i in range(2)] + [("t", "fr", "e9", "l-ok")],
        "tenant_id string, home_id string, node_id string, circuit_id string")
    pts = {(r.node_id, r.points, r.point_limit) for r in
           C.check_max_points(circuits, equipment, norms).collect()}
    assert pts == {("ded", 2, 1)}


def test_delivery_chain_and_rcd(spark, homes):
    nodes = spark.createDataFrame([
        ("t", "fr", "d", "Delivery", "electrical", {}),
        ("t", "fr", "m", "Meter", "electrical", {}),
        ("t", "fr", "x", "Disconnect", "electrical", {}),
        ("t", "fr", "b", "DistributionBoard", "electrical", {}),
        ("t", "fr", "b2", "DistributionBoard", "electrical", {}),
        ("t", "fr", "r", "RCD", "electrical", {"sensitivity": "30"}),
        ("t", "fr", "r2", "RCD", "electrical", {"sensitivity": "300"}),
    ], NODES)
    links = spark.createDataFrame([
        ("t", "fr", "d", "m", "feeds"), ("t", "fr", "m", "b", "feeds"),
        ("t", "fr", "r", "b", "locatedIn"), ("t", "fr", "r2", "b2", "locatedIn"),
    ], LINKS)
    norms = C.active_norms(homes)
    chain = {(r.tenant_id, r.home_id, tuple(r.missing)) for r in
             C.check_delivery_chain(nodes, links, norms).collect()}
    assert chain == {("t", "fr", ("Disconnect>DistributionBoard", "Meter>Disconnect"))}
    rcd = {r.node_id for r in C.check_rcd(nodes, links, norms).collect()}
    assert rcd == {"b2"}


def test_nesting(spark):
    nodes = spark.createDataFrame([
        ("t", "h", "re", "RealEstate", "spatial", {}),
        ("t", "h", "a", "Area", "spatial", {}),
        ("t", "h", "s1", "Space", "spatial", {}),
        ("t", "h", "s2", "Space", "spatial", {}),
        ("t", "h", "g", "GTL", "spatial", {}),
        ("t", "h", "e", "Thermostat", "automation", {}),
        ("t", "h", "lost", "Light", "equipment", {}),
    ], NODES)
    links = spark.createDataFrame([
        ("t", "h", "a", "re", "locatedIn"), ("t", "h", "s1", "a", "locatedIn"),
        ("t", "h", "s2", "re", "locatedIn"), ("t", "h", "g", "s1", "locatedIn"),
        ("t", "h", "e", "g", "locatedIn"), ("t", "h", "e", "ghost", "locatedIn"),
    ], LINKS)
    got = {(r.node_id, r.parent_id, r.parent_class) for r in
           C.check_nesting(nodes, links).collect()}
    assert got == {("s2", "re", "RealEstate"), ("e", "ghost", None), ("lost", None, None)}


def test_field_domains(spark):
    circuits = spark.createDataFrame([
        circuit("fr", "c1", "Lightning", phase=4), circuit("fr", "c2", "Socket", phase=0),
        circuit("fr", "c3", "Socket", phase=None)], CIRCUITS)
    nodes = spark.createDataFrame([
        ("t", "fr", "s1", "Space", "spatial", {"surface": "12,5"}),
        ("t", "fr", "s2", "Space", "spatial", {"surface": "-3"}),
        ("t", "fr", "s3", "Space", "spatial", {"surface": "12.5"}),
        ("t", "fr", "s4", "Space", "spatial", {})], NODES)
    links = spark.createDataFrame([("t", "fr", "c3", "p1", "hasProtection"),
                                   ("t", "fr", "c3", "p2", "hasProtection"),
                                   ("t", "fr", "c2", "p3", "hasProtection")], LINKS)
    got = {(r.node_id, r.field, r.value) for r in
           C.check_field_domains(circuits, nodes, links).collect()}
    assert got == {("c1", "circuit_type", "Lightning"), ("c1", "phase", "4"),
                   ("c2", "phase", "0"), ("s1", "surface", "12,5"), ("s2", "surface", "-3"),
                   ("c3", "protection", "2")}


def test_apply_norm_defaults_keeps_stored_values(spark, homes):
    circuits = spark.createDataFrame([
        circuit("fr", "l", "Lighting", amps=None, section=None),
        circuit("de", "l", "Lighting", amps=16, section=None),
        circuit("ch", "l", "Lighting", amps=None, section=None)], CIRCUITS)
    got = {(r.home_id, r.rated_current, r.cross_section, r.wiring) for r in
           C.apply_norm_defaults(circuits, homes, C.active_norms(homes)).collect()}
    assert got == {("fr", d("10.000000"), d("1.500000"), "3G1.5"),
                   ("de", d("16.000000"), d("1.500000"), "NYM 3x1.5")}


USERS = "user_id string, groups array<string>, auth_state string, show_demo boolean"


def test_resolve_tiers_examples(spark):
    users = spark.createDataFrame([
        ("a", None, "signed_in", None), ("b", ["grp-admins"], "signed_in", None),
        ("c", ["grp-professional", "grp-welcome"], "signed_in", None),
        ("d", ["grp-professional"], "loading", None), ("e", [], "signed_in", None)], USERS)
    got = {r.user_id: r.tier for r in A.resolve_tiers(users).collect()}
    assert got == {"a": "guest", "b": "guest", "c": "professional", "d": "guest", "e": "guest"}


def test_access_matrix_counts_and_monotone(spark, sf001):
    caps = spark.read.parquet(f"{sf001}/capabilities.parquet")
    m = A.capability_matrix(caps)
    allowed = {r.tier: r.n for r in m.filter("allowed").groupBy("tier").count()
               .withColumnRenamed("count", "n").collect()}
    ranks = {t: i for i, t in enumerate(rules.TIERS)}
    mins = [ranks.get(r.min_tier, 0) for r in caps.collect()]
    assert allowed == {t: sum(m <= i for m in mins) for t, i in ranks.items()}
    assert allowed["guest"] == 2 and allowed["professional"] == 30
    by_cap: dict[str, list] = {}
    for r in m.collect():
        by_cap.setdefault(r.capability_id, []).append((ranks[r.tier], r.allowed))
    for rows in by_cap.values():
        flags = [a for _, a in sorted(rows)]
        assert flags == sorted(flags)


def test_quota_examples(spark, sf001):
    quotas = spark.read.parquet(f"{sf001}/tier_quotas.parquet")
    got = {r.tier: r.quota for r in A.quota_matrix(quotas)
           .filter("quota_key = 'maxHomesCloud'").collect()}
    assert got == {"guest": None, "welcome": 0, "standard": 3, "professional": -1}


def test_owned_homes_examples(spark):
    homes = spark.createDataFrame([("t", "h1"), ("t", "h2"), ("t", "h3"), ("t", "h4")],
                                  "tenant_id string, home_id string")
    ra = spark.createDataFrame([
        ("t", "h1", "urn:agent:cognito:sub:a", "Owner", "active"),
        ("t", "h2", "urn:agent:cognito:sub:a", "Owner", "ended"),
        ("t", "h3", "urn:agent:cognito:sub:a", "Installer", "active"),
        ("t", "gone", "urn:agent:cognito:sub:a", "Owner", "active")],
        "tenant_id string, home_id string, agent string, role string, status string")
    links = spark.createDataFrame([("t", "h4", "urn:agent:cognito:sub:a", "x", "owns")], LINKS)
    got = {(r.owner_sub, r.home_id) for r in R.owned_homes(links, ra, homes).collect()}
    assert got == {("a", "h1"), ("a", "h4")}


def test_visible_homes_demo_rules(spark):
    users = spark.createDataFrame([
        ("g", None, "signed_in", False), ("w0", ["grp-welcome"], "signed_in", False),
        ("w1", ["grp-welcome"], "signed_in", None), ("s1", ["grp-standard"], "signed_in", None),
        ("s2", ["grp-standard"], "signed_in", True), ("s0", ["grp-standard"], "signed_in", None)],
        USERS)
    homes = spark.createDataFrame([
        ("demo", "D1", True), ("w1", "H1", False), ("s1", "H2", False), ("s2", "H3", False),
        ("g", "H4", False)], "tenant_id string, home_id string, is_demo boolean")
    owned = spark.createDataFrame([(u, u, t, h) for u, t, h in
                                   [("w1", "w1", "H1"), ("s1", "s1", "H2"), ("s2", "s2", "H3"),
                                    ("g", "g", "H4")]],
                                  "agent string, owner_sub string, tenant_id string, "
                                  "home_id string")
    got = {(r.user_id, r.home_id, r.badge) for r in
           R.visible_homes(users, homes, owned).collect()}
    assert got == {("g", "D1", "demo"), ("w0", "D1", "demo"), ("w1", "H1", "local"),
                   ("s1", "H2", "cloud"), ("s2", "H3", "cloud"), ("s2", "D1", "demo"),
                   ("s0", "D1", "demo")}
