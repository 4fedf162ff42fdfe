"""Readiness-model operators on a built table with a planted signal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from launchlens.operators.model import (cross_validated_predictions, feature_importances, feature_matrix,
                                        fit_readiness_model, quantile_strata, stratified_folds)
from launchlens.operators.stats import fit_metrics

FEATURES = ("signal", "noise_a", "noise_b", "flag")
SMALL = {"n_trees": 15, "learning_rate": 0.3, "max_depth": 3, "min_rows_per_leaf": 5}


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(42)
    rows = []
    for i in range(1200):
        s = rng.random() * 10
        rows.append((f"g{i}", s, rng.random(), rng.random(), rng.random() < 0.3,
                     None if i % 97 == 0 else 5 * s + rng.gauss(0, 1)))
    return spark.createDataFrame(rows, "game_id string, signal double, noise_a double, noise_b double, "
                                       "flag boolean, score double")


def test_matrix_casts_fills_and_drops_unlabelled(table):
    m = feature_matrix(table, "game_id", FEATURES, "score")
    assert m.count() == 1200 - len(range(0, 1200, 97))
    assert dict(m.dtypes)["flag"] == "double"


def test_planted_signal_ranks_first_and_cv_beats_the_mean(table):
    m = feature_matrix(table, "game_id", FEATURES, "score").cache()
    model = fit_readiness_model(m, FEATURES, SMALL)
    imp = feature_importances(model, FEATURES).collect()
    assert imp[0]["feature"] == "signal"
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    folds = stratified_folds(quantile_strata(m.select("game_id", F.col("label")), "label", 5),
                             "game_id", "stratum", 5, 42)
    oof = cross_validated_predictions(m, folds, "game_id", FEATURES, 5, SMALL)
    per_fold = fit_metrics(oof, "label", "oof_predicted_score", by=["fold"]).collect()
    assert len(per_fold) == 5 and sum(r["n"] for r in per_fold) == m.count()
    assert all(r["r2"] > 0.5 for r in per_fold)
    in_sample = fit_metrics(model.transform(m), "label", "prediction").collect()[0]["r2"]
    assert in_sample > sum(r["r2"] for r in per_fold) / 5
