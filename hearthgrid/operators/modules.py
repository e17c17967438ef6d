"""Rules for types that tenants define or import in their own modules.

A declaration is ``(tenant_id, module, class, super_class, design_view)``;
one class may have several rows (several superclasses or views). The
module rules of the vocabulary apply to every declared class:

- ``no_core_parent``: following superclasses through the tenant's own
  declarations never reaches a core class (no parent, a parent nobody
  declares, or a cycle);
- ``several_views``: the class is declared in more than one design view;
- ``redefines_core``: the class name, without a ``prefix:``, is a core
  term in any letter case.

The superclass closure runs per tenant as rounds of joins, one round per
step of the longest declaration chain, each checkpointed so lineage stays
short. Core terms are a literal list inside generated code.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.paths import shortest_paths
from hearthgrid.operators.vocabulary import CORE_CLASSES
from hearthgrid.session import storage_root

DECL_KEY = ["tenant_id", "class"]


def _local_name(col):
    return F.regexp_replace(col, r"^[^:]*:", "")


def reaching_core(declarations: DataFrame) -> DataFrame:
    """(tenant_id, class) of every declared class with a path of
    superclasses to a core class."""
    storage_root(declarations.sparkSession)
    edges = (declarations.select("tenant_id", "class", "super_class")
             .filter(F.col("super_class").isNotNull()).distinct().cache().checkpoint())
    reach = (edges.filter(_local_name(F.col("super_class")).isin(*CORE_CLASSES))
             .select(*DECL_KEY).distinct().checkpoint())
    while True:
        parents = reach.select("tenant_id", F.col("class").alias("super_class"))
        fresh = (edges.join(parents, ["tenant_id", "super_class"], "left_semi")
                 .select(*DECL_KEY).distinct()
                 .join(reach, DECL_KEY, "left_anti").checkpoint())
        if fresh.isEmpty():
            return reach
        reach = reach.unionByName(fresh).checkpoint()


def check_custom_types(declarations: DataFrame) -> DataFrame:
    """One row per declared class and broken rule: tenant_id, module,
    class, rule, detail."""
    decl = declarations.select("tenant_id", "module", "class", "super_class", "design_view")
    classes = decl.select("tenant_id", "module", "class").distinct()
    no_core = (classes.join(reaching_core(decl), DECL_KEY, "left_anti")
               .withColumn("rule", F.lit("no_core_parent"))
               .withColumn("detail", F.lit(None).cast("string")))
    views = (decl.filter(F.col("design_view").isNotNull())
             .groupBy("tenant_id", "class")
             .agg(F.sort_array(F.collect_set("design_view")).alias("views"))
             .filter(F.size("views") > 1))
    several = (classes.join(views, DECL_KEY)
               .select("tenant_id", "module", "class", F.lit("several_views").alias("rule"),
                       F.array_join("views", ",").alias("detail")))
    core_by_upper = F.create_map(*[x for c in CORE_CLASSES for x in (F.lit(c.upper()),
                                                                     F.lit(c))])
    term = F.try_element_at(core_by_upper, F.upper(F.trim(_local_name(F.col("class")))))
    redefines = (classes.select("*", term.alias("detail")).filter(F.col("detail").isNotNull())
                 .withColumn("rule", F.lit("redefines_core")))
    cols = ["tenant_id", "module", "class", "rule", "detail"]
    return no_core.select(*cols).unionByName(several.select(*cols)) \
        .unionByName(redefines.select(*cols))


class Published(NamedTuple):
    classes: DataFrame  # tenant_id, module, class, published, core_class, steps
    broken: DataFrame  # tenant_id, module, rule


def publish_modules(declarations: DataFrame, core: DataFrame) -> Published:
    """Which modules of tenants may be published, and the rules that others
    break.

    ``declarations`` has tenant_id, module, class, superclass and
    design_view; ``core`` the ``class`` names of the core vocabulary, which
    is small. A tenant's published modules are the largest set in which

    - each module names at most one design view (``several_views``),
    - no class has a core term's name, ignoring case (``redefines_core``),
    - every class reaches a core term by superclasses that published modules
      declare (``no_core_parent``); one way is enough.

    So a module falls with those it builds on. ``core_class`` is the core
    term reached in the fewest ``steps``, the first by name among several.
    """
    storage_root(declarations.sparkSession)
    module = ["tenant_id", "module"]
    rows = declarations.select(*module, "class", "superclass", "design_view").distinct().checkpoint()
    names = F.broadcast(core.select(F.lower("class").alias("_name")).distinct())
    broken = [rows.groupBy(*module).agg(F.count_distinct("design_view").alias("n")).where("n > 1")
              .select(*module, F.lit("several_views").alias("rule")),
              rows.join(names, F.lower("class") == F.col("_name"), "left_semi")
              .select(*module, F.lit("redefines_core").alias("rule")).distinct()]
    left = rows.join(broken[0].unionByName(broken[1]), module, "left_anti").checkpoint()
    terms = F.broadcast(core.select(F.col("class").alias("superclass")).distinct())
    settled = []
    while True:
        reached = (shortest_paths(left, ["tenant_id"], "class", "superclass").join(terms, "superclass", "left_semi")
                   .groupBy("tenant_id", "class")
                   .agg(F.min(F.struct(F.col("hops").alias("steps"), F.col("superclass").alias("core_class")))
                        .alias("best")))
        judged = left.join(reached, ["tenant_id", "class"], "left").checkpoint()
        fallen = judged.where("best is null").select(*module, F.lit("no_core_parent").alias("rule")).distinct()
        # Tenants that lose no module are done.
        settled.append(judged.join(fallen, "tenant_id", "left_anti"))
        if fallen.isEmpty():
            break
        broken.append(fallen)
        left = left.join(fallen.select("tenant_id").distinct(), "tenant_id", "left_semi") \
            .join(fallen, module, "left_anti").checkpoint()
    good = reduce(DataFrame.unionByName, settled).select(*module, "class", "best.core_class", "best.steps",
                                                         F.lit(True).alias("published")).distinct()
    classes = (rows.select(*module, "class").distinct().join(good, [*module, "class"], "left")
               .select(*module, "class", F.coalesce("published", F.lit(False)).alias("published"),
                       "core_class", "steps"))
    return Published(classes, reduce(DataFrame.unionByName, broken))
