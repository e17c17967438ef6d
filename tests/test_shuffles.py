"""Jobs over whole fleets move each row between tasks as seldom as they can."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hearthgrid.plans import compliance, graph, vocabulary
from hearthgrid.sources import bundles
from hearthgrid.sources.tables import Fleet


def shuffled(df, *columns: str) -> int:
    """How many shuffles of a plan move all of the given columns."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return sum(set(columns) <= set(re.findall(r"(\w+)#", names)) for names in moved)


@pytest.fixture
def large_tables(spark):
    """Joins planned as for tables too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_links_are_counted_by_class_after_one_shuffle_of_both_ends(spark, sf0001, large_tables):
    usage = graph.class_usage_graph(spark, sf0001)
    assert shuffled(usage, "source", "target") == 1
    assert shuffled(usage, "node_id", "class") == 2  # one for each end; the second is the first, used again


def test_nodes_meet_their_parents_after_one_shuffle_for_each_join(spark, sf0001, large_tables):
    nesting = compliance.check_nesting(spark, sf0001)
    assert shuffled(nesting, "tenant_id", "home_id") == 4  # nodes, their links, both together, parents


def test_equipment_stays_with_its_space(spark, sf0001, large_tables):
    assert shuffled(graph.spatial_paths(spark, sf0001), "equipment_id") == 0


def test_copies_of_links_take_no_shuffle_of_their_own(spark, sf0001):
    assert shuffled(vocabulary.vocabulary_release_impact(spark, sf0001), "source", "target") == 0


def test_documents_are_packed_where_they_are_made(spark, sf0001):
    f = Fleet(spark, sf0001)
    at = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    archives = bundles.pack(bundles.bundle_members(f.homes, f.nodes, f.links, f.role_assignments, at))
    assert shuffled(archives) > 0 and shuffled(archives, "content") == 0
