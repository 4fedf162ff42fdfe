"""Boosted trees: exact splits, and the jobs that a fit takes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from launchlens.operators import boosting
from launchlens.operators.boosting import BoostedTrees, fit_boosted_trees
from launchlens.plans import study as study_module

ONE_TREE = {"n_trees": 1, "max_depth": 2, "learning_rate": 1.0, "subsample": 1.0, "min_rows_per_leaf": 5, "seed": 1}


def steps(spark):
    """The label follows from two features; the third says nothing."""
    return spark.range(400).select("id", (F.col("id") % 20).alias("x"), (F.col("id") % 3 == 0).alias("flag"), F.lit(7).alias("same"),
                                   F.expr("IF(id % 20 > 12, 30D, 0D) + IF(id % 3 = 0, 4D, 0D)").alias("label"))


@pytest.mark.parametrize("few_rows", [1000, 10])
def test_one_tree_finds_the_steps(spark, tmp_path, monkeypatch, few_rows):
    monkeypatch.setattr(boosting, "FEW_ROWS", few_rows)
    table = steps(spark)
    all_rows, low_rows = fit_boosted_trees(table, ["x", "flag", "same"], [F.lit(True), F.col("x") <= 12], ONE_TREE)
    all_rows.save(spark, f"{tmp_path}/model")
    found = BoostedTrees.load(spark, f"{tmp_path}/model").transform(table).collect()
    assert all(r["prediction"] == pytest.approx(r["label"], abs=1e-3) for r in found)
    assert all_rows.gains[0] > all_rows.gains[1] > all_rows.gains[2] == 0
    # The second model never saw a row of the upper step.
    assert low_rows.transform(table).agg(F.max("prediction")).first()[0] == pytest.approx(4.0, abs=1e-3)


def test_small_leaves_and_no_rows(spark):
    table = steps(spark).where("id < 9")
    alone, = fit_boosted_trees(table, ["x", "flag"], [F.lit(True)], ONE_TREE)
    assert {round(r["prediction"], 3) for r in alone.transform(table).collect()} == {round(12 / 9, 3)}
    none, = fit_boosted_trees(table.where("id < 0"), ["x", "flag"], [F.lit(True)], ONE_TREE)
    assert none.transform(table).agg(F.max("prediction")).first()[0] == 0.0


def test_models_share_their_jobs(spark, monkeypatch):
    monkeypatch.setattr(boosting, "FEW_ROWS", 10)
    context, table = spark.sparkContext, steps(spark).cache()

    def jobs(name, uses):
        context.setJobGroup(name, name)
        fit_boosted_trees(table, ["x", "flag"], uses, {**ONE_TREE, "n_trees": 4})
        return len(context.statusTracker().getJobIdsForGroup(name))

    assert jobs("five models", [F.col("id") % 5 != i for i in range(5)]) <= jobs("one model", [F.lit(True)]) + 2


def test_the_model_is_fitted_without_the_folds(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(study_module, "cross_validated_predictions", lambda *_: pytest.fail("folds aren't asked for"))
    study = study_module.LaunchStudy(spark, os.path.join(data_root, "sf0.001"), str(tmp_path), ONE_TREE)
    assert study.predictions.count() == study.scored.count()


def test_scores_stored_with_the_rows_give_the_same_trees(spark, monkeypatch):
    settings, table = {**ONE_TREE, "n_trees": 5, "learning_rate": 0.3}, steps(spark).repartition(1).cache()
    here, = fit_boosted_trees(table, ["x", "flag"], [F.lit(True)], settings)
    monkeypatch.setattr(boosting, "FEW_ROWS", 10)
    monkeypatch.setattr(boosting, "CHAIN", 2)
    spread, = fit_boosted_trees(table, ["x", "flag"], [F.lit(True)], settings)
    assert (spread.split_feature, spread.split_bin, spread.leaves) == (here.split_feature, here.split_bin, here.leaves)
