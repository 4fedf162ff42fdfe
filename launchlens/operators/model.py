"""Readiness model: design matrix, stratified folds, boosted trees, validation.

The trees are those of ``operators.boosting``; data stays distributed and only
the fitted trees reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.operators.bins import edges_bin_index
from launchlens.operators.boosting import BoostedTrees, fit_boosted_trees
from launchlens.operators.numbering import with_group_position
from launchlens.operators.quantiles import assert_distinct_edges, quantile_edges
from launchlens.operators.stats import fit_metrics
from launchlens.preset import GBT_PARAMS


def feature_columns(features: Sequence[str]) -> list:
    """Every feature as a double (booleans 1/0, NULL as 0)."""
    return [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in features]


def feature_matrix(df: DataFrame, key: str, features: Sequence[str], label: str) -> DataFrame:
    """key, every feature as a double (booleans 1/0, NULL as 0), and ``label``.

    Only rows with a non-null label are kept.
    """
    return (df.where(F.col(label).isNotNull())
            .select(key, *feature_columns(features), F.col(label).cast("double").alias("label")))


def quantile_strata(df: DataFrame, value: str, q: int, name: str = "stratum") -> DataFrame:
    """Add the 1-based quantile bin of ``value`` on interpolated edges; fail on repeated edges."""
    edges = quantile_edges(df, value, q).cache()
    try:
        assert_distinct_edges(edges)
        edge_list = edges.collect()[0]["edges"]
    finally:
        edges.unpersist()
    lit_edges = F.array(*[F.lit(float(e)) for e in edge_list])
    return df.withColumn(name, edges_bin_index(value, lit_edges))


def stratified_folds(df: DataFrame, key: str, stratum: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Assign folds 0..k-1 so fold sizes differ by at most one within each stratum.

    Rows are shuffled by a seeded 64-bit hash of the key (ties by key), then
    dealt round-robin.  The tasks that number them follow the row count, so a
    stratum may be of any size.
    """
    h = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    placed = with_group_position(h, [stratum], ["_h", key], "_pos")
    return placed.withColumn("fold", (F.col("_pos") % k).cast("int")).drop("_h", "_pos")


def fit_readiness_model(matrix: DataFrame, features: Sequence[str], params: dict | None = None) -> BoostedTrees:
    """Fit boosted trees on every row of the feature matrix."""
    return fit_boosted_trees(matrix, features, [F.lit(True)], GBT_PARAMS | (params or {}))[0]


def cross_validated_predictions(matrix: DataFrame, folds: DataFrame, key: str,
                                features: Sequence[str], k: int = 5, params: dict | None = None) -> DataFrame:
    """Out-of-fold predictions: each fold predicted by a model fitted on the other folds.

    The k models are fitted together.
    """
    data = matrix.join(folds.select(key, "fold"), key)
    models = fit_boosted_trees(data, features, [F.col("fold") != f for f in range(k)], GBT_PARAMS | (params or {}))
    parts = [model.transform(data.where(F.col("fold") == f)) for f, model in enumerate(models)]
    return reduce(DataFrame.unionByName, parts).select(
        key, "fold", "label", F.col("prediction").alias("oof_predicted_score"))


def time_backtest(matrix: DataFrame, year: str, features: Sequence[str],
                  params: dict | None = None) -> DataFrame:
    """For each year after the first: errors of a model fitted on all earlier years.

    ``baseline_mae`` is the error of always predicting the earlier years' mean.  The models are
    fitted together; only one row per year reaches the driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    years = sorted(r[0] for r in matrix.select(year).where(F.col(year).isNotNull()).distinct().collect())
    models = dict(zip(years[1:], fit_boosted_trees(
        matrix, features, [F.col(year) < y for y in years[1:]], GBT_PARAMS | (params or {})))) if years[1:] else {}

    def test_year(y: int) -> tuple:
        known, new = matrix.where(F.col(year) < y), matrix.where(F.col(year) == y)
        n_train, mean = known.agg(F.count("*"), F.avg("label")).first()
        rows = models[y].transform(new)
        n, r2, mae = fit_metrics(rows, "label", "prediction").first()
        return y, n_train, n, r2, mae, new.agg(F.avg(F.abs(F.col("label") - mean))).first()[0]

    with ThreadPoolExecutor(max_workers=4) as pool:
        found = list(pool.map(test_year, years[1:]))
    return matrix.sparkSession.createDataFrame(
        found, f"{year} int, n_train long, n_test long, r2 double, mae double, baseline_mae double")


def feature_importances(model: BoostedTrees, features: Sequence[str]) -> DataFrame:
    """Share of each feature in the squared error that the model's splits took away, ranked, one row per feature."""
    total = sum(model.gains)
    rows = [(f, gain / total if total > 0 else 0.0) for f, gain in zip(features, model.gains)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return SparkSession.active().createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")
