"""Properties of the distributed operators on generated inputs (Hypothesis).

Each property holds for any input, so the generated tables include ties,
repeated values, NULLs, one-valued columns and lopsided groups.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from launchlens.operators.quantiles import exact_quantiles
from launchlens.operators.ranks import with_running_count
from launchlens.operators.stats import rank_sum_test

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

values = st.lists(st.one_of(st.none(), st.integers(-30, 30).map(lambda v: v / 4)), min_size=1, max_size=120)
groups = st.lists(st.tuples(st.booleans(), st.integers(0, 12).map(float)), min_size=2, max_size=150)


def _table(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "x double")


@SETTINGS
@given(rows=groups)
def test_rank_sum_u_of_both_sides_adds_to_n1_n2(spark, rows):
    df = spark.createDataFrame(rows, "g boolean, v double").withColumn("h", ~F.col("g"))
    a = rank_sum_test(df, ["v"], "g").collect()[0]
    b = rank_sum_test(df, ["v"], "h").collect()[0]
    assert (a["n1"], a["n2"]) == (b["n2"], b["n1"])
    if a["n1"] and a["n2"]:
        assert a["u"] + b["u"] == pytest.approx(a["n1"] * a["n2"])
        if a["z"] is not None:
            assert a["z"] == pytest.approx(b["z"]) and a["p_value"] == pytest.approx(b["p_value"])


@SETTINGS
@given(rows=groups, parts=st.integers(1, 9))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "g boolean, v double")
    moved = df.repartition(parts)

    def rank_test(t):
        return sorted(tuple(r) for r in rank_sum_test(t, ["v"], "g").collect())

    def quantiles(t):
        return sorted(tuple(r) for r in exact_quantiles(t, "v", [0.1, 0.5, 0.9], ["a", "b", "c"], by=["g"],
                                                        method="ranks").collect())

    def counts(t):
        d = t.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
        return sorted(tuple(r) for r in with_running_count(d, ["g"], ["v"], count_col="c",
                                                           n_buckets=4).collect())

    assert rank_test(df) == rank_test(moved)
    assert quantiles(df) == quantiles(moved)
    assert counts(df) == counts(moved)


@SETTINGS
@given(rows=groups)
def test_rank_and_buffer_quantiles_agree(spark, rows):
    df = spark.createDataFrame(rows, "g boolean, v double")
    probs, names = [0.0, 0.25, 0.5, 0.9, 1.0], ["q0", "q25", "q50", "q90", "q100"]
    by_rank = {r["g"]: r for r in exact_quantiles(df, "v", probs, names, by=["g"], method="ranks").collect()}
    by_buffer = {r["g"]: r for r in exact_quantiles(df, "v", probs, names, by=["g"]).collect()}
    assert set(by_rank) == set(by_buffer)
    for g, r in by_rank.items():
        for n in names:
            assert r[n] == pytest.approx(by_buffer[g][n])
