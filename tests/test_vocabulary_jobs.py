"""Norm shapes, vocabulary releases, tenants' modules and paths, on small
rows made up here."""

from __future__ import annotations

import datetime as dt
import functools
import random
from collections import defaultdict

import pytest

from hearthgrid import rules
from hearthgrid.functions import paths
from hearthgrid.functions.paths import shortest_paths
from hearthgrid.operators.modules import publish_modules
from hearthgrid.operators.releases import Release, vocabulary_impact
from hearthgrid.operators.roles import roles_at, uncovered_access
from hearthgrid.operators.shapes import audit_shapes
from hearthgrid.plans.vocabulary import publish_tenant_modules
from hearthgrid.sources.tables import read_table

CLASSES = [("Space", None), ("TechnicalSpace", "Space"), ("GTL", "TechnicalSpace"), ("Equipment", None),
           ("Lamp", "Equipment"), ("Spot", "Lamp"), ("Lamp", "Spot")]  # the last row closes a loop


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def breadth_first(edges: set[tuple]) -> dict[tuple, int]:
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    out = {}
    for start in list(after):
        front, hops = {start}, 0
        while front:
            hops += 1
            front = {b for a in front for b in after.get(a, ()) if (start, b) not in out}
            out.update({(start, b): hops for b in front})
    return out


def test_paths_match_breadth_first_search(spark):
    draw = random.Random(3)
    edges = {(g, draw.randrange(14), draw.randrange(14)) for g in range(3) for _ in range(20)}
    df = spark.createDataFrame([*edges, *edges, (1, None, 3)], "g int, a int, b int")
    want = {(g, *pair, hops) for g in range(3)
            for pair, hops in breadth_first({(a, b) for h, a, b in edges if h == g}).items()}
    assert rows(shortest_paths(df, ["g"], "a", "b")) == want


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(paths, "reduce", lambda *args: rounds.append(1) or functools.reduce(*args))
    chain = spark.range(200).selectExpr("id as a", "id + 1 as b")
    found = shortest_paths(chain, [], "a", "b")
    assert found.count() == 200 * 201 // 2 and found.where("hops <> b - a").isEmpty()
    assert len(rounds) <= 9


def test_a_new_shape_row_adds_a_rule(spark):
    nodes = spark.createDataFrame(
        [("t", "h", "a", "Space", {"surface": "8.5"}), ("t", "h", "b", "GTL", {"surface": "2"}),
         ("t", "h", "b", "GTL", {"surface": "1.25"}), ("t", "h", "c", "Space", {"surface": "12,5"}),
         ("t", "h", "d", "Space", {"surface": "9"}), ("t", "h", "e", "Space", {}),
         ("t", "h", "f", "Light", {"surface": "1"}), ("t", "abroad", "a", "Space", {"surface": "1"}),
         ("t", "h", "s", "Space", {"surface": "10", "zone": "night"}), ("t", "h", "p", "Unnamed", None)],
        "tenant_id string, home_id string, node_id string, class string, properties map<string,string>")
    equipment = spark.createDataFrame(
        [("t", "h", "p", "Spot", 70.5), ("t", "h", "q", "Lamp", None), ("t", "h", "r", "Spot", 70.0)],
        "tenant_id string, home_id string, node_id string, class string, power_rating double")
    homes = spark.createDataFrame([("t", "h", " fr "), ("t", "h", None), ("t", "abroad", "BE")],
                                  "tenant_id string, home_id string, country string")
    classes = spark.createDataFrame(CLASSES, "class string, superclass string")

    def gaps(*shapes):
        found = audit_shapes(homes, nodes, [equipment], rules.shapes_df(spark, list(shapes)), classes)
        return {(r.node_id, r.norm_id, r.path, float(r.bound), r.actual) for r in found.collect()}

    surface = ("site", "FR", "Space", {}, "surface", "min", "9")
    power = ("site", "fr", "Equipment", {}, "powerRating", "max", "70")
    bedroom = ("rest", "FR", "Space", {"zone": "night"}, "surface", "min", "11")
    small = {("a", "site", "surface", 9.0, 8.5), ("b", "site", "surface", 9.0, 1.25),
             ("c", "site", "surface", 9.0, None)}
    assert gaps(surface) == small
    assert gaps(surface, power, bedroom) == small | {("p", "site", "powerRating", 70.0, 70.5),
                                                     ("s", "rest", "surface", 11.0, 10.0)}


def test_release_adds_and_clears_problems(spark):
    tree = "class string, superclass string"
    ends = "predicate string, domain string, range string"
    old = Release(spark.createDataFrame([("Board", None), ("Circuit", None), ("Oven", "Circuit")], tree),
                  spark.createDataFrame([("has", "Board", "Circuit"), ("old", None, None)], ends))
    # Ovens move away from circuits, boards go, and links may be named new.
    new = Release(spark.createDataFrame([("Circuit", None), ("Oven", None), ("Lamp", "Circuit")], tree),
                  spark.createDataFrame([("has", None, "Circuit"), ("new", "Circuit", None)], ends))
    elements = spark.createDataFrame(
        [("t", "h", "b", "Board"), ("t", "h", "c", "Circuit"), ("t", "h", "o", "Oven"), ("t", "h", "l", "Lamp"),
         ("t", "h", "l", "Lamp"), ("t", "h", "u", "Unknown"), ("t", "h", "n", None)],
        "tenant_id string, home_id string, node_id string, class string")
    links = spark.createDataFrame(
        [("t", "h", "b", "c", "has"), ("t", "h", "b", "o", "has"), ("t", "h", "b", "l", "has"),
         ("t", "h", "c", "c", "has"), ("t", "h", "agent", "c", "old"), ("t", "h", "o", "c", "new"),
         ("t", "h", "c", "b", "new"), ("t", "h", "c", "b", "never"), ("t", "h", "b", "outside", "has")],
        "tenant_id string, home_id string, source string, target string, predicate string")
    got = {tuple(r)[2:] for r in vocabulary_impact(elements, links, old, new).collect()}
    assert got == {
        ("b", None, "class", "Board", "added"), ("l", None, "class", "Lamp", "cleared"),
        ("b", "o", "range", "has", "added"), ("b", "l", "range", "has", "cleared"),
        ("c", "c", "domain", "has", "cleared"), ("agent", "c", "property", "old", "added"),
        ("o", "c", "property", "new", "cleared"), ("o", "c", "domain", "new", "added"),
        ("c", "b", "property", "new", "cleared")}


def plain_modules(declared: list[tuple], core: set[str]) -> set[tuple]:
    """Tenant by tenant, dropping modules until none falls."""
    out = set()
    for tenant in {r[0] for r in declared}:
        own = [r for r in declared if r[0] == tenant]
        modules = {r[1] for r in own}
        kept = {m for m in modules
                if len({r[4] for r in own if r[1] == m and r[4]}) < 2
                and not any(r[2].lower() in {c.lower() for c in core} for r in own if r[1] == m)}
        while True:
            edges = {(r[2], r[3]) for r in own if r[1] in kept and r[3]}
            best: dict[str, tuple] = {}
            for (a, b), hops in breadth_first(edges).items():
                if b in core:
                    best[a] = min(best.get(a, (hops, b)), (hops, b))
            lost = {r[1] for r in own if r[1] in kept and r[2] not in best}
            if not lost:
                break
            kept -= lost
        out |= {(r[0], r[1], r[2], r[1] in kept, *(best[r[2]][::-1] if r[1] in kept else (None, None))) for r in own}
    return out


def test_modules_fall_with_those_they_build_on(spark):
    declared = [
        ("t", "good", "Pool", "Space", "spatial"), ("t", "good", "Pool", "Lamp", None), ("t", "good", "Deep", "Pool", None),
        ("t", "mixed", "Sauna", "Space", "spatial"), ("t", "mixed", "Stove", "Lamp", "electrical"),
        ("t", "upon", "Steam", "Sauna", None), ("t", "further", "Mist", "Steam", None),
        ("t", "loop", "A", "B", None), ("t", "loop", "B", "A", None), ("t", "copy", "LAMP", "Lamp", None),
        ("t", "rescued", "C", "Steam", None), ("t", "rescued", "C", "Deep", None), ("u", "own", "Steam", "Lamp", None)]
    df = spark.createDataFrame(declared + declared[:3], "tenant_id string, module string, class string, "
                                                        "superclass string, design_view string")
    core = spark.createDataFrame([("Space",), ("Lamp",)], "class string")
    found = publish_modules(df, core)
    columns = ["tenant_id", "module", "class", "published", "core_class", "steps"]
    want = plain_modules(declared, {"Space", "Lamp"})
    assert rows(found.classes.select(columns)) == want
    assert {r[1] for r in want if r[3]} == {"good", "rescued", "own"}
    assert rows(found.broken) == {("t", "mixed", "several_views"), ("t", "copy", "redefines_core"),
                                  ("t", "upon", "no_core_parent"), ("t", "further", "no_core_parent"),
                                  ("t", "loop", "no_core_parent")}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_published_modules_of_all_tenants(spark, tables, request):
    root = request.getfixturevalue(tables)
    declared = [tuple(r)[:5] for r in read_table(spark, root, "vocabulary").collect()]
    core = {r[2] for r in declared if r[:2] == ("platform", "core")}
    columns = ["tenant_id", "module", "class", "published", "core_class", "steps"]
    assert rows(publish_tenant_modules(spark, root).select(columns)) == plain_modules(
        [r for r in declared if r[0] != "platform"], core)


def test_busy_contexts_match_the_plain_condition(spark):
    draw, day = random.Random(8), dt.datetime(2024, 1, 1)

    def some_day():
        return None if draw.random() < 0.1 else day + dt.timedelta(hours=draw.randrange(4000))

    held = [("t", "h", "x", f"agent{i % 7}", "Operator", some_day(), some_day()) for i in range(300)]
    facts = [(i, "t", "h", "x", some_day()) for i in range(60)] + [(99, "t", "h", "y", day)]
    assignments = spark.createDataFrame(held, "tenant_id string, home_id string, context string, agent string, "
                                              "role string, valid_from timestamp, valid_to timestamp")
    got = roles_at(spark.createDataFrame(facts, "event_id long, tenant_id string, home_id string, context string, "
                                                "ts timestamp"), assignments)
    want = []
    for i, _, _, context, ts in facts:
        hits = [(i, a, "Operator") for *_, c, a, _, low, high in held if c == context
                and (low is None or ts and low <= ts) and (high is None or ts and ts < high)]
        want += hits or [(i, None, None)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_access_without_a_role(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    me = "urn:agent:cognito:sub:"
    events = [(1, "edit", "ann", day[0]), (2, "save", "ann", day[5]), (2, "save", "ann", day[5]),
              (3, "lock", "ann", day[6]), (4, "alert", "ann", day[7]), (5, "edit", "bob", day[2]),
              (6, "edit", "eve", day[3]), (7, "save", None, day[4])]
    df = spark.createDataFrame([(i, "t", "h", kind, user, ts) for i, kind, user, ts in events],
                               "event_id long, tenant_id string, home_id string, kind string, user_id string, ts timestamp")
    held = spark.createDataFrame([("t", "h", me + "ann", None, day[5]), ("t", "other", me + "eve", None, None)],
                                 "tenant_id string, home_id string, agent string, valid_from timestamp, valid_to timestamp")
    links = spark.createDataFrame([("t", "h", me + "bob", "urn:home:h", "owns")],
                                  "tenant_id string, home_id string, source string, target string, predicate string")
    assert rows(uncovered_access(df, held, links)) == {
        ("t", "h", "ann", 2, 1, day[5], day[6]), ("t", "h", "eve", 1, 0, day[3], day[3]),
        ("t", "h", None, 1, 1, day[4], day[4])}
