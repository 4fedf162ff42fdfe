"""Operators on small hand-built tables, against closed forms and brute force."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from launchlens import preset as P
from launchlens.functions.numeric import ratio_or_inf, round_half_even
from launchlens.functions.tags import has_any_tag, parse_tag_list
from launchlens.operators.bins import edges_bin_index, fixed_bins
from launchlens.operators.model import quantile_strata, stratified_folds
from launchlens.operators.quantiles import _bracketed_quantiles, exact_quantiles, quantile_edges
from launchlens.operators.ranks import with_running_count
from launchlens.operators.score import composite_score
from launchlens.operators.stats import correlation_pairs, fit_metrics, linear_trend, rank_sum_test, target_correlations


def _one(df):
    return df.collect()[0]


def test_score_closed_form_and_nulls(spark):
    df = spark.createDataFrame(
        [(0.8, 250, 10000, 1.5, 0.1), (0.8, None, 10000, 1.5, 0.1), (1.2, 9999, 99999, 9.0, -0.5)],
        "positive_ratio double, reviews_24h long, peak_ccu_24h long, median_playtime_24h double, refund_rate double")
    got = [r[0] for r in df.select(composite_score()).collect()]
    assert got == [75.0, None, 100.0]


def test_round_half_even_matches_numpy(spark):
    vals = [0.125, 0.135, 2.675, 1.005, -0.125, 66.5549999, 12.345]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in vals]


def test_tag_parsing_and_whole_tag_flags(spark):
    # Made-up tag strings with spacing, repeats and near-miss tokens.
    df = spark.createDataFrame([(" Co-op | PvP|Co-op||  ",), ("Online Co-op",), ("Local Co-op|co-op",), (None,), ("",)],
                               "tags string")
    out = df.select(parse_tag_list("tags").alias("t")).select(
        "t", has_any_tag("t", P.TAG_FLAG_RULES["has_multiplayer"]).alias("mp")).collect()
    assert [r["t"] for r in out] == [["Co-op", "PvP"], ["Online Co-op"], ["Local Co-op", "co-op"], [], []]
    assert [r["mp"] for r in out] == [True, True, False, False, False]


def test_fixed_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (30.0,), (30.01,), (100.0,), (100.01,), (None,)], "x double")
    label, idx = fixed_bins("x", P.TIER_EDGES, P.TIER_LABELS)
    got = [(r[0], r[1]) for r in df.select(label, idx).collect()]
    assert got == [(None, None), ("Flop", 1), ("Below Avg", 2), ("Elite", 5), (None, None), (None, None)]
    price = spark.createDataFrame([(0.0,)], "p double")
    coarse, _ = fixed_bins("p", P.PRICE_EDGES, P.PRICE_LABELS)
    script, _ = fixed_bins("p", P.PRICE_SCRIPT_EDGES, P.PRICE_LABELS)
    assert tuple(_one(price.select(coarse, script))) == ("F2P", None)


@pytest.mark.parametrize("method", ["percentile", "ranks"])
def test_exact_quantiles_interpolate(spark, method):
    df = spark.createDataFrame([(float(i),) for i in range(1, 11)], "x double")
    row = _one(exact_quantiles(df, "x", [0.5, 0.9], ["m", "p90"], method=method))
    assert row["m"] == pytest.approx(5.5) and row["p90"] == pytest.approx(9.1)


@pytest.mark.parametrize("method", ["percentile", "ranks"])
def test_grouped_quantiles_match_numpy(spark, method):
    rng = random.Random(7)
    rows = [(g, float(rng.choice([rng.random() * 100, round(rng.random() * 10)]))) for g in "abc" for _ in range(300)]
    rows.append(("d", 4.0))
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r["g"]: [r[n] for n in names] for r in exact_quantiles(df, "x", probs, names, by=["g"], method=method).collect()}
    for g in "abcd":
        xs = np.array([x for gg, x in rows if gg == g])
        assert got[g] == pytest.approx(list(np.quantile(xs, probs)), rel=1e-12)


def test_quantiles_from_a_coarse_sketch_stay_exact(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.lognormal(5, 2, 15_000), np.full(5_000, 40.0)])  # a quarter of all rows is equal
    probs, names = [0.0, 0.01, 0.3, 0.5, 0.51, 0.999, 1.0], list("abcdefg")
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    got = _one(_bracketed_quantiles(df, "x", probs, names, [], accuracy=100))
    assert list(got) == pytest.approx(list(np.quantile(values, probs)), rel=1e-12)


def test_quantile_bins_keep_ties_together_and_reject_repeated_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 2, 3, 4]], "x double")
    edges = quantile_edges(df, "x", 2).collect()[0]["edges"]
    got = [r[0] for r in df.select(edges_bin_index("x", F.array(*[F.lit(e) for e in edges]))).collect()]
    assert got == [1, 1, 1, 1, 2, 2]
    bad = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 2, 3]], "x double")
    with pytest.raises(ValueError):
        quantile_strata(bad, "x", 3)


def test_running_count_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(0, 50), rng.randint(1, 4)) for g in ("a", "b") for _ in range(400)]
    dedup = {}
    for g, v, c in rows:
        dedup[(g, v)] = dedup.get((g, v), 0) + c
    df = spark.createDataFrame([(g, v, c) for (g, v), c in dedup.items()], "g string, v long, c long")
    got = {(r["g"], r["v"]): r["cum"] for r in
           with_running_count(df, ["g"], ["v"], count_col="c", n_buckets=8, out="cum").collect()}
    for (g, v), _c in dedup.items():
        assert got[(g, v)] == sum(c for (gg, vv), c in dedup.items() if gg == g and vv <= v)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (1.0, 3.0, 5.0), (1.0, 4.0, 8.0)], "c double, x double, y double")
    got = {r["feature"]: r for r in target_correlations(df, ["c", "x"], "y").collect()}
    assert got["c"]["r"] is None and got["c"]["rank"] == 2
    assert got["x"]["r"] == pytest.approx(np.corrcoef([2, 3, 4], [3, 5, 8])[0, 1])


def test_linear_trend_closed_form(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [2.0, 1.0, 4.0, 3.0, 5.0])), "x double, y double")
    r = _one(linear_trend(df, "x", "y"))
    assert (r["slope"], r["intercept"], r["r"]) == (pytest.approx(0.8), pytest.approx(0.6), pytest.approx(0.8))
    assert r["p_value"] == pytest.approx(0.104088, abs=1e-6)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert _one(linear_trend(flat, "x", "y"))["slope"] is None


def _pair_count_u(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)


def test_rank_sum_test_closed_form_and_pair_counting(spark):
    a, b = [3, 4, 4, 6], [1, 2, 3, 4, 5]
    df = spark.createDataFrame([(True, float(v)) for v in a] + [(False, float(v)) for v in b], "g boolean, v double")
    r = _one(rank_sum_test(df, ["v"], "g"))
    assert r["u"] == 14.5 and r["z"] == pytest.approx(1.000869, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.316890, abs=1e-6)
    rng = random.Random(11)
    xs = [rng.randint(0, 20) for _ in range(150)]
    ys = [rng.randint(0, 25) for _ in range(170)]
    df2 = spark.createDataFrame([(True, float(v)) for v in xs] + [(False, float(v)) for v in ys] + [(True, None)],
                                "g boolean, v double")
    r2 = _one(rank_sum_test(df2, ["v"], "g"))
    assert r2["u"] == pytest.approx(_pair_count_u(xs, ys)) and (r2["n1"], r2["n2"]) == (150, 170)
    empty = spark.createDataFrame([(True, 1.0), (True, 2.0)], "g boolean, v double")
    assert _one(rank_sum_test(empty, ["v"], "g"))["p_value"] is None


def test_fit_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "y double, p double")
    r = _one(fit_metrics(df, "y", "p"))
    assert r["r2"] == pytest.approx(0.5) and r["mae"] == pytest.approx(1 / 3)


def test_ratio_is_infinite_for_zero_rest_mean(spark):
    df = spark.createDataFrame([(2.0, 0.0)], "a double, b double")
    assert _one(df.select(ratio_or_inf("a", "b")))[0] == math.inf


def test_stratified_folds_balance_within_strata(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(f"g{i}", float(rng.randint(0, 400)) / 4) for i in range(1003)], "game_id string, s double")
    strata = quantile_strata(df, "s", 5)
    folds = stratified_folds(strata, "game_id", "stratum", 5, 42)
    rows = folds.collect()
    assert len(rows) == 1003 and len({r["game_id"] for r in rows}) == 1003
    for s in range(1, 6):
        sizes = [sum(1 for r in rows if r["stratum"] == s and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = {r["game_id"]: r["fold"] for r in stratified_folds(strata, "game_id", "stratum", 5, 42).collect()}
    assert again == {r["game_id"]: r["fold"] for r in rows}


def test_pairs_are_exhaustive():
    assert len(list(itertools.combinations(range(11), 2))) == 55


def test_lookup_join_splits_hot_keys(spark):
    from launchlens.operators.joins import lookup_join
    facts = spark.createDataFrame([(i, 1 if i % 3 else (i % 7) + 2) for i in range(300)] + [(999, None)],
                                  "fid long, k long")
    dim = spark.createDataFrame([(k, f"s{k}") for k in range(1, 6)], "k long, name string")
    plain = sorted(map(tuple, facts.join(dim, "k", "left").select("fid", "k", "name").collect()))
    split = lookup_join(facts, dim, "k", "left", max_broadcast_rows=2, hot_key_rows=50)
    assert sorted(map(tuple, split.select("fid", "k", "name").collect())) == plain


def test_broadcast_check_measures_bytes(spark):
    from launchlens.operators.joins import fits_broadcast, lookup_join
    dim = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "k long, name string")
    # 50 rows of 8 + 1,000 bytes each: 50,400 bytes.
    assert fits_broadcast(dim, max_rows=100, max_bytes=60_000)
    assert not fits_broadcast(dim, max_rows=100, max_bytes=40_000)
    assert not fits_broadcast(dim, max_rows=10, max_bytes=10**9)
    facts = spark.createDataFrame([(i % 50, i) for i in range(500)], "k long, v long")
    joined = lookup_join(facts, dim, "k", "left", max_broadcast_rows=100, max_broadcast_bytes=40_000)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
    assert joined.count() == 500 and joined.where("name IS NULL").count() == 0


def test_a_score_needs_every_metric(spark):
    whole = {"positive_ratio": 1.0, "reviews_24h": 500.0, "peak_ccu_24h": 5000.0, "median_playtime_24h": 3.0, "refund_rate": 0.0}
    rows = [tuple(whole.values())] + [tuple(x if c == lost else v for c, v in whole.items()) for lost in whole for x in (None, float("nan"))]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in whole))
    assert [r["s"] for r in table.select(composite_score().alias("s")).collect()] == [100.0] + [None] * 10


def test_correlation_pairs_match_pandas_with_missing_values(spark):
    rng = np.random.default_rng(9)
    table = pd.DataFrame(rng.normal(1e6, 3, (500, 4)), columns=list("abcd"))
    table["b"] += table["a"]
    table["constant"] = 0.1
    table = table.mask(rng.random(table.shape) < 0.2)
    table["none"] = np.nan
    rows = [tuple(None if v != v else v for v in row) for row in table.itertuples(index=False)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in table)).repartition(3)
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in correlation_pairs(df, list(table)).collect()}
    assert len(got) == 15
    for (a, b), r in got.items():
        if {a, b} & {"constant", "none"}:
            assert r is None
        else:
            assert r == pytest.approx(table[a].corr(table[b]), abs=1e-9)
    assert all(r["r"] is None for r in correlation_pairs(df.limit(0), ["a", "b"]).collect())
