"""Module rules for tenant-defined types, on hand-made declarations."""

from __future__ import annotations

from hearthgrid.operators import modules

from conftest import spark_rows

SCHEMA = "tenant_id string, module string, class string, super_class string, design_view string"


def test_module_rules(spark):
    decl = spark.createDataFrame([
        # A chain through the tenant's own class reaches a core class.
        ("a", "a:elec", "Cabinet", "DistributionBoard", "electrical"),
        ("a", "a:elec", "SmallCabinet", "Cabinet", "electrical"),
        # A parent nobody declares, and a cycle without a core class.
        ("a", "a:elec", "Orphan", "Nowhere", "electrical"),
        ("a", "a:elec", "Loop1", "Loop2", "electrical"),
        ("a", "a:elec", "Loop2", "Loop1", "electrical"),
        ("a", "a:elec", "NoParent", None, "electrical"),
        # Declared in two views.
        ("a", "a:mixed", "Lamp", "Light", "equipment"),
        ("a", "a:mixed", "Lamp", "Light", "lighting"),
        # A core term under another case and a module prefix.
        ("a", "a:spatial", "a:SPACE", "Space", "spatial"),
        # Another tenant's class does not count as a parent.
        ("b", "b:elec", "Mini", "Cabinet", "electrical"),
    ], SCHEMA)
    got = spark_rows(modules.check_custom_types(decl).select("tenant_id", "class", "rule",
                                                              "detail"))
    assert got == sorted([
        ("a", "Orphan", "no_core_parent", None),
        ("a", "Loop1", "no_core_parent", None),
        ("a", "Loop2", "no_core_parent", None),
        ("a", "NoParent", "no_core_parent", None),
        ("a", "Lamp", "several_views", "equipment,lighting"),
        ("a", "a:SPACE", "redefines_core", "Space"),
        ("b", "Mini", "no_core_parent", None),
    ], key=repr)
