"""Operators on a few rows made up here, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from hearthgrid.operators import access, compliance, designs, homes, roles

DAY = [dt.datetime(2024, 1, d) for d in range(1, 12)]
KEY = "tenant_id string, home_id string, "
OWNER = "urn:agent:cognito:sub:"


def rows(df, *columns) -> list[tuple]:
    """All rows, sorted; nulls last."""
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()),
                  key=lambda r: [(v is None, str(v)) for v in r])


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(
        [("ann", ["grp-professional", "grp-admins"], "signed_in", None), ("bob", ["grp-welcome"], "signed_in", None),
         ("eve", None, "signed_in", None)], "user_id string, groups array<string>, auth_state string, show_demo boolean")


@pytest.fixture(scope="module")
def capabilities(spark):
    return spark.createDataFrame(
        [("platform.cloud_save", "standard", None), ("design.electrical", "welcome", {"welcome": {"max": "3"}}),
         ("design.hvac", "professional", None)],
        "capability_id string, min_tier string, constraints map<string,map<string,string>>")


@pytest.fixture(scope="module")
def nodes(spark):
    """An old home with a floor, in which a light and an oven stand."""
    return spark.createDataFrame(
        [("ann", "h", "re", "RealEstate", "spatial", {}), ("ann", "h", "area", "Area", "spatial", {}),
         ("ann", "h", "floor", "Floor", "spatial", {"level": "2"}), ("ann", "h", "room", "Space", "spatial", {}),
         ("ann", "h", "lamp", "Light", "electrical", {}), ("ann", "h", "lamp", "Light", "electrical", {}),
         ("ann", "h", "rcd", "RCD", "electrical", {}), ("bob", "h", "rcd", "RCD", "electrical", {"sensitivity": "10"}),
         ("bob", "h", "heat", "Heater", "heating", {}), ("bob", "h", "odd", "Space", None, None)],
        KEY + "node_id string, class string, design_view string, properties map<string,string>")


@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame(
        [("ann", "h", a, b, "locatedIn") for a, b in (("lamp", "room"), ("room", "floor"), ("floor", "area"),
                                                      ("area", "re"), ("lamp", "room"))]
        + [("ann", "h", "rcd", "lamp", "feeds"), ("bob", "h", "rcd", "gone", "feeds")],
        KEY + "source string, target string, predicate string")


def test_rights(users, capabilities):
    assert rows(access.lookup_constraints(users, capabilities).where("tier_constraint is not null")) == [
        ("bob", "design.electrical", "welcome", {"max": "3"})]
    assert rows(access.check_access(users, capabilities).where("allowed"), "user_id", "capability_id") == [
        ("ann", "design.electrical"), ("ann", "design.hvac"), ("ann", "platform.cloud_save"), ("bob", "design.electrical")]
    assert rows(access.check_group_access(users)) == [("ann", True, False), ("bob", False, False), ("eve", False, False)]


def test_design_views_beyond_the_plan(nodes, users, capabilities):
    assert rows(access.audit_view_entitlements(nodes, users, capabilities)) == [
        ("bob", "h", "heat", "heating", "design.hvac", "welcome", "professional")]


def test_quota_usage(spark, nodes, users, capabilities):
    stored = spark.createDataFrame([("ann", "h", False, "active"), ("ann", "old", False, "archived"), ("ann", "x", True, "active"),
                                    ("bob", "h", None, "draft")],
                                   KEY + "is_demo boolean, creation_status string")
    quotas = spark.createDataFrame([("professional", "maxHomesCloud", -1), ("welcome", "maxHomesCloud", 0),
                                    ("professional", "maxSpacesPerHome", 1), ("welcome", "maxSpacesPerHome", None)],
                                   "tier string, quota_key string, quota int")
    got = access.quota_usage(stored, nodes, users, quotas, capabilities)
    assert rows(got.where("quota_key = 'maxHomesCloud'"), "tenant_id", "used", "quota", "over", "can_add") == [
        ("ann", 1, -1, False, True), ("bob", 1, 0, True, False)]
    assert rows(got.where("quota_key = 'maxSpacesPerHome' and home_id = 'h'"),
                "tenant_id", "used", "quota", "over", "can_add") == [("ann", 1, 1, False, False), ("bob", 1, None, None, None)]


def test_home_documents(spark):
    stored = spark.createDataFrame([("t", "h", "urn:home:h", OWNER + "ann", DAY[1]), ("t", "i", "urn:home:i", "", DAY[2])],
                                   KEY + "iri string, created_by string, created_at timestamp")
    assert rows(homes.build_owner_assignments(stored), "home_id", "agent", "role", "context", "status", "valid_from") == [
        ("h", OWNER + "ann", "Owner", "urn:home:h", "active", DAY[1]), ("i", None, "Owner", "urn:home:i", "active", DAY[2])]


def test_roles(spark):
    held = spark.createDataFrame(
        [("t", "h", "1", OWNER + "ann", "Owner", "urn:home:h", "active"), ("t", "h", "2", OWNER + "bob", "Installer", "eq", None),
         ("t", "i", "3", None, "Operator", "urn:home:i", "active"), ("t", "i", "3", OWNER + "x", "Owner", "urn:home:i", "ended"),
         ("t", "i", "4", None, "Owner", "urn:home:i", "active")],
        KEY + "iri string, agent string, role string, context string, status string")
    stored = spark.createDataFrame([("t", "h", None), ("t", "i", False), ("t", "demo", True)], KEY + "is_demo boolean")
    assert rows(roles.derive_role_shortcuts(held), "source", "predicate", "target") == [
        ("eq", "installedBy", OWNER + "bob"), (OWNER + "ann", "owns", "urn:home:h"), (OWNER + "x", "owns", "urn:home:i")]
    assert rows(roles.check_required_roles(stored, held), "home_id", "missing_role") == [
        ("h", "Operator"), ("i", "Operator"), ("i", "Owner")]
    assert rows(roles.check_role_cardinality(held), "iri", "n_agent", "n_role", "n_context") == [
        ("3", 1, 2, 1), ("4", 0, 1, 1)]


def test_saved_designs_replace_whole_homes(spark, nodes):
    saves = spark.createDataFrame(
        [(1, "ann", "h", DAY[1], "ann", 2, '{"nodes": [{"id": "new", "type": "Space"}]}'),
         (2, "ann", "h", DAY[2], "ann", 1, '{"nodes": []}'), (3, "bob", "h", DAY[3], "bob", None, "cut {")],
        "event_id long, " + KEY + "ts timestamp, user_id string, version long, payload string")
    assert rows(designs.latest_designs(saves), "tenant_id", "version", "event_id") == [("ann", 2, 1), ("bob", None, 3)]
    current, rejects = designs.apply_saves(nodes, saves)
    assert rows(current, "tenant_id", "node_id", "class", "source") == [
        ("ann", "new", "Space", "save"), ("bob", "heat", "Heater", "current"), ("bob", "odd", "Space", "current"),
        ("bob", "rcd", "RCD", "current")]
    assert rows(rejects, "event_id") == [(3,)]


def test_coverage_and_summary(spark):
    circuits = spark.createDataFrame([("t", "fr", "a", "Lighting"), ("t", "fr", "a", "Lighting"), ("t", "be", "a", "Lighting"),
                                      ("t", "fr", "b", "IRVE")], KEY + "node_id string, circuit_type string")
    norms = spark.createDataFrame([("t", "fr", "nfc15100"), ("t", "be", "arei-rgie")], KEY + "norm_id string")
    assert rows(compliance.norm_coverage(circuits, norms)) == [
        ("IRVE", [], 1, 0, 1), ("Lighting", ["din-vde-0100", "nfc15100"], 2, 1, 1)]
    broken = spark.createDataFrame([("t", "fr", "n1", "error"), ("t", "fr", "n1", "error"), ("t", "be", "n1", "warning")],
                                   KEY + "norm_id string, severity string")
    stored = spark.createDataFrame([("t", "fr", " fr"), ("t", "be", "BE")], KEY + "country string")
    total = {tuple(r)[:4]: tuple(r)[4:] for r in compliance.compliance_summary(broken, stored).collect()}
    assert total[None, None, None, 7] == (3, 2) and total["FR", "n1", "error", 0] == (2, 1) and len(total) == 14
