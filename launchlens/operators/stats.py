"""Correlation, least-squares trend and rank-sum tests as single aggregations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from launchlens.functions.numeric import normal_two_sided_p, pearson_r, t_test_p_from_r
from launchlens.operators.ranks import with_running_count
from launchlens.session import new_work_dir


def _num(c: str):
    return F.col(c).cast("double")


def target_correlations(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Pearson r of each feature with the target, pairwise-complete, ranked by |r|.

    The features are unpivoted next to the target and reduced by one grouped
    aggregation (a handful of sums per feature, combined map-side).  Booleans
    count as 1/0.  r is NULL for a constant column or fewer than two pairs,
    and ranks last.
    """
    long = df.select(_num(target).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), _num(f).alias("_x")) for f in features])).alias("_kv")
    ).select("_y", "_kv.feature", "_kv._x")
    agg = long.groupBy("feature").agg(pearson_r("_y", "_x").alias("r"),
                                      F.regr_count("_y", "_x").cast("long").alias("n_pairs"))
    domain = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = (agg.join(F.broadcast(domain), "feature", "right")
           .withColumn("n_pairs", F.coalesce("n_pairs", F.lit(0)).cast("long"))
           .withColumn("r", F.when(F.col("n_pairs") >= 2, F.col("r"))))
    # One row per feature: the ranking window runs over a small table.
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.abs("r").desc_nulls_last(), F.col("feature"))).cast("int"))


def _pair_sums(pairs: Sequence[tuple[str, str]], variables: Sequence[str], centres: Sequence[float]):
    """Sums over the rows of a task that a correlation needs, one row per pair of variables."""
    first, second = (np.array([variables.index(pair[i]) for pair in pairs]) for i in (0, 1))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            x = np.column_stack([c.fill_null(at).to_numpy(zero_copy_only=False) for c, at in zip(batch.columns, centres)])
            x = x - np.array(centres)  # a missing value counts as 0 in every sum
            total = total + np.stack([known.T @ known, x.T @ known, (x * x).T @ known, x.T @ x])
        if np.ndim(total):
            n, own, squares, products = total
            sums = [n[first, second], own[first, second], own[second, first],
                    squares[first, second], squares[second, first], products[first, second]]
            yield pa.RecordBatch.from_arrays([*(pa.array(names) for names in zip(*pairs)), *map(pa.array, sums)],
                                             names=["feature_a", "feature_b", "n", "a", "b", "aa", "bb", "ab"])
    return summed


def correlation_pairs(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pearson r for every pair (a before b) of ``variables``, from the rows that have both.

    Each task multiplies the matrix of its centred values, and that of which values are there, with
    themselves, so it passes on one row per pair however many rows it reads.  r is NULL when either
    variable is constant over the common rows.
    """
    spark = df.sparkSession
    pairs = [(a, b) for i, a in enumerate(variables) for b in variables[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], "feature_a string, feature_b string, r double")
    values = df.select(*[_num(c).alias(c) for c in variables])
    centres = [c or 0.0 for c in values.agg(*[F.avg(c) for c in variables]).first()]
    sums = values.mapInArrow(_pair_sums(pairs, list(variables), centres), "feature_a string, feature_b string, "
                             + ", ".join(f"{c} double" for c in ("n", "a", "b", "aa", "bb", "ab")))
    sums = sums.groupBy("feature_a", "feature_b").agg(*[F.sum(c).alias(c) for c in ("n", "a", "b", "aa", "bb", "ab")])
    # A spread this small beside the squares is the rounding error of a constant.
    spread = lambda c: F.when(F.col("n") * F.col(c * 2) - F.col(c) ** 2 > 1e-12 * F.col("n") * F.col(c * 2),
                              F.col("n") * F.col(c * 2) - F.col(c) ** 2)
    r = (F.col("n") * F.col("ab") - F.col("a") * F.col("b")) / (F.sqrt(spread("a")) * F.sqrt(spread("b")))
    domain = spark.createDataFrame(pairs, "feature_a string, feature_b string")
    return sums.select("feature_a", "feature_b", r.alias("r")).join(F.broadcast(domain), ["feature_a", "feature_b"], "right")


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x with Pearson r, t and the two-sided t-test p.

    One row: n, slope, intercept, r, t, p_value.  Slope, r, t and p are NULL
    when x is constant.
    """
    xx, yy = _num(x), _num(y)
    base = df.where(xx.isNotNull() & yy.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(yy, xx).alias("_sxx"), F.regr_sxy(yy, xx).alias("_sxy"),
        F.regr_syy(yy, xx).alias("_syy"), F.avg(xx).alias("_mx"), F.avg(yy).alias("_my"),
        pearson_r(yy, xx).alias("r"))
    slope = F.try_divide(F.col("_sxy"), F.when(F.col("_sxx") > 0, F.col("_sxx")))
    r = F.col("r")
    t = F.when(F.col("n") > 2, F.when(F.abs(r) < 1, r * F.sqrt((F.col("n") - 2) / (1 - r * r))))
    return base.select(
        F.col("n").cast("long").alias("n"), slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r.alias("r"), t.alias("t"), t_test_p_from_r(r, F.col("n")).alias("p_value"))


def fit_metrics(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """n, R-squared (1 - SSE/SST about the rows' own mean) and MAE per group."""
    e = _num(label) - _num(prediction)
    grouped = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    grouped = grouped.groupBy(*by) if by else grouped.groupBy()
    agg = grouped.agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("_sse"),
                      (F.var_pop(_num(label)) * F.count(F.lit(1))).alias("_sst"),
                      F.avg(F.abs(e)).alias("mae"))
    return agg.select(*by, F.col("n").cast("long").alias("n"),
                      (1 - F.try_divide(F.col("_sse"), F.when(F.col("_sst") > 0, F.col("_sst")))
                       ).alias("r2"), "mae")


def rank_sum_test(df: DataFrame, metrics: Sequence[str], group_flag: str) -> DataFrame:
    """Two-sided Mann-Whitney U test of each metric between flag true (group 1) and false.

    Midranks over ties, tie-corrected variance, continuity correction 0.5 and
    a normal p-value.  The metrics are unpivoted and reduced to distinct
    (metric, value) counts; running counts over values come from bucketed
    windows, so no metric is ranked in a single task.  Returns metric, n1,
    n2, u, z, p_value, and the group means mean1 and mean2 taken from the same
    counts.
    """
    long = df.where(F.col(group_flag).isNotNull()).select(
        F.col(group_flag).cast("boolean").alias("_g"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), _num(m).alias("v"))
                            for m in metrics])).alias("kv")
    ).select("_g", "kv.metric", "kv.v").where(F.col("v").isNotNull())
    path = new_work_dir(df.sparkSession, "rank-counts") + "/table"  # written, since the ranking reads them three times
    (long.groupBy("metric", "v").agg(F.count(F.lit(1)).alias("t"), F.count(F.when(F.col("_g"), 1)).alias("a"))
     .write.parquet(path))
    counts = df.sparkSession.read.parquet(path)
    ranked = with_running_count(counts, ["metric"], ["v"], count_col="t", out="cum")
    midrank = F.col("cum").cast("double") - (F.col("t").cast("double") - 1.0) / 2.0
    tt = F.col("t").cast("double")
    per = (ranked.groupBy("metric")
           .agg(F.sum(F.col("a").cast("double") * midrank).alias("_r1"),
                F.sum(F.col("a")).cast("long").alias("n1"),
                F.sum(F.col("t")).cast("long").alias("_n"),
                F.sum(tt * tt * tt - tt).alias("_ties"),
                F.sum(F.col("a").cast("double") * F.col("v")).alias("_sum1"),
                F.sum((F.col("t") - F.col("a")).cast("double") * F.col("v")).alias("_sum2")))
    names = df.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    per = per.join(F.broadcast(names), "metric", "right")
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("double")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
    n2 = n - n1
    u = F.coalesce(F.col("_r1"), F.lit(0.0)) - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12.0 * ((n + 1) - F.try_divide(F.col("_ties"), n * (n - 1)))
    ok = (n1 > 0) & (n2 > 0) & (var > 0)
    z = F.when(ok, (F.abs(u - n1 * n2 / 2) - 0.5) / F.sqrt(F.when(ok, var)))
    return per.select(
        "metric", n1.cast("long").alias("n1"), n2.cast("long").alias("n2"),
        F.when(n > 0, u).alias("u"),
        z.alias("z"), F.when(z.isNotNull(), normal_two_sided_p(z)).alias("p_value"),
        F.try_divide(F.col("_sum1"), F.when(n1 > 0, n1)).alias("mean1"),
        F.try_divide(F.col("_sum2"), F.when(n2 > 0, n2)).alias("mean2"))
