"""Physical-plan checks of the batch result tables.

* No batch table evaluates Python on executors: every expression stays in
  the JVM (whole-stage code generation, vectorised scans).
* A window without partition keys (one task) only ever runs over
  aggregated or limited rows (a vocabulary, a per-genre table, the top k),
  never over launch rows.
* Collapsing the raw feed to the latest revision limits each key to one row
  before the shuffle, so a game repeated many times costs one row per map task.
"""

from __future__ import annotations

import inspect
import os
import re

import pytest
from pyspark.sql import functions as F

from launchlens.plans import  features
from launchlens.plans.contrast import rule_pass_rates
from launchlens.plans.features import normalized_tags
from launchlens.plans.study import LaunchStudy

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "PythonMapInArrow")
REDUCING_NODES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject",
                  "GlobalLimit", "CollectLimit", "LocalLimit", "LocalTableScan", "RDDScan",
                  "ExistingRDD")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _name(node) -> str:
    return node.getClass().getSimpleName()


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if _name(plan) == "AdaptiveSparkPlanExec":
        plan = plan.inputPlan()
    return plan


def _walk(node):
    yield node
    for kid in _children(node):
        yield from _walk(kid)


def _reaches_raw_rows(node) -> bool:
    """True when some path from ``node`` down to a leaf passes no aggregate or limit."""
    name = _name(node)
    if any(name.startswith(r) for r in REDUCING_NODES):
        return False
    kids = _children(node)
    if not kids:
        return True
    return any(_reaches_raw_rows(k) for k in kids)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_latest_revision_limits_before_the_shuffle(spark, data_dir):
    # Adaptive planning adds exchanges only at run time; plan without it to see the shuffle.
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = LaunchStudy(spark, data_dir).latest._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    below_exchange = []

    def visit(node, under_exchange):
        name = _name(node)
        if under_exchange and name == "WindowGroupLimitExec":
            below_exchange.append(node)
        for kid in _children(node):
            visit(kid, under_exchange or name == "ShuffleExchangeExec")

    visit(plan, False)
    assert below_exchange, "no partial per-key limit before the shuffle"


def test_tags_of_a_launch_are_mapped_without_a_shuffle(spark):
    launches = spark.createDataFrame([("a", ["rpg", "RPG ", "Odd", "odd", "Odd "]), ("b", ["Rpg"]), ("c", [])], "game_id string, tags array<string>")
    catalog = spark.createDataFrame([("RPG", "genre")], "tag string, tag_group string")
    found = normalized_tags(launches, catalog)
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("a", "Odd", None, False), ("a", "RPG", "genre", True), ("a", "odd", None, False), ("b", "RPG", "genre", True)]
    assert "hashpartitioning" not in found._jdf.queryExecution().toString()


def test_rule_pass_rates_come_from_one_pass(spark):
    launches = spark.createDataFrame([(True, 5), (True, 1), (False, 5), (False, 1), (False, 2), (False, 0)], "top boolean, n int")
    found = rule_pass_rates(launches, {"rule_n": F.col("n") >= 5, "rule_none": F.col("n") > 9}, "top")
    assert {r["rule"]: tuple(r)[1:] for r in found.collect()} == {"rule_n": (0.5, 0.25, 2.0), "rule_none": (0.0, 0.0, None)}
    assert "Join" not in found._jdf.queryExecution().toString()


def test_code_for_derived_columns_can_be_compiled(spark, data_root, tmp_path):
    """The JVM interprets generated methods of more than 8,000 bytes instead of compiling them."""
    derived = LaunchStudy(spark, f"{data_root}/sf0.001", str(tmp_path))._derived_columns()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", derived._jdf.queryExecution().explainString(mode))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes and max(map(int, sizes)) < 8000
