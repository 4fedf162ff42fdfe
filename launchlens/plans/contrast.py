"""What sets the top cohort apart: correlations, rank tests and cohort contrasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens import preset as P
from launchlens.operators import cohorts as C
from launchlens.operators.distributions import histogram
from launchlens.operators.stats import correlation_pairs, linear_trend, rank_sum_test
from launchlens.plans.features import checklist_rules
from launchlens.plans.study import LaunchStudy


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of 21 launch features with the score, ranked by magnitude."""
    return LaunchStudy.open(spark, data_dir).score_correlations


def top_feature_correlation_matrix(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Pairwise r among the k features most correlated with the score, and the score."""
    s = LaunchStudy.open(spark, data_dir)
    scored = s.scored
    top = [r["feature"] for r in s.score_correlations.where(F.col("rank") <= k).orderBy("rank").collect()]
    return correlation_pairs(scored, top + ["score"])


def rating_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line and Pearson t-test of score on the studio's prior rating."""
    return linear_trend(LaunchStudy.open(spark, data_dir).scored, "developer_avg_prior_rating", "score")


def rating_trend_line(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """The trend line of score on the studio's prior rating at equal steps from 0.2 to 1.0."""
    line = rating_score_trend(spark, data_dir).select("slope", "intercept")
    rating = F.lit(0.2) + F.col("id") * 0.8 / (points - 1)
    return spark.range(points).crossJoin(F.broadcast(line)).select(
        F.col("id").cast("int").alias("point"), rating.alias("prior_rating"),
        (F.col("intercept") + F.col("slope") * rating).alias("fitted_score"))


def _trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = LaunchStudy.open(spark, data_dir).scored
    line = linear_trend(scored, "developer_avg_prior_rating", "score").select("slope", "intercept")
    rows = scored.where(F.col("developer_avg_prior_rating").isNotNull()).crossJoin(F.broadcast(line))
    return rows.withColumn("prediction", F.col("intercept") + F.col("slope") * F.col("developer_avg_prior_rating"))


def trend_line_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared and mean absolute error of the prior-rating trend line."""
    rows = _trend_rows(spark, data_dir)
    e = F.col("score") - F.col("prediction")
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("_sse"),
                   (F.var_pop("score") * F.count(F.lit(1))).alias("_sst"), F.avg(F.abs(e)).alias("mae"))
    return agg.select("n", (1 - F.try_divide(F.col("_sse"), F.when(F.col("_sst") > 0, F.col("_sst"))))
                      .alias("r2"), "mae")


def trend_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of residuals of the prior-rating trend line."""
    rows = _trend_rows(spark, data_dir).withColumn("residual", F.col("score") - F.col("prediction"))
    return histogram(rows, "residual", bins).drop("_group_n")


def cohort_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum tests of twelve metrics between the top cohort and the rest."""
    return LaunchStudy.open(spark, data_dir).cohort_tests.drop("mean1", "mean2")


def discount_score_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum test of scores between launches without (group 1) and with a discount."""
    rows = LaunchStudy.open(spark, data_dir).scored.withColumn(
        "_no_discount", ~F.col("has_launch_discount"))
    return rank_sum_test(rows, ["score"], "_no_discount").drop("metric", "mean1", "mean2")


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and rest means of twelve metrics with ratio, rank-test p and significance."""
    # The rank test's (metric, value) counts also give both cohort means: one pass.
    tests = LaunchStudy.open(spark, data_dir).cohort_tests
    order = spark.createDataFrame([(m, i) for i, m in enumerate(P.COMPARE_METRICS)], "metric string, _pos int")
    means = tests.select("metric", F.col("mean1").alias("top_mean"), F.col("mean2").alias("rest_mean")) \
        .join(F.broadcast(order), "metric", "right")
    return C.cohort_comparison(means, tests)


def flag_prevalence_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent with each of seven traits in the top cohort and the rest, and the gap."""
    return C.flag_prevalence_gap(LaunchStudy.open(spark, data_dir).scored, P.COHORT_FLAGS, "is_top10")


def tag_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each tag appears in the top cohort than in the rest."""
    return C.tag_enrichment(LaunchStudy.open(spark, data_dir).scored, "tags", "is_top10")


def tag_pair_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each pair of tags occurs together in the top cohort than in the rest."""
    return C.tag_pair_enrichment(LaunchStudy.open(spark, data_dir).scored, "tags", "is_top10")


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean profile of the top cohort and the rest, with the wishlist multiplier."""
    return cohort_profile_table(LaunchStudy.open(spark, data_dir))


def cohort_profile_table(study: LaunchStudy) -> DataFrame:
    """The cohort profile of one study."""
    means = {
        "mean_score": "score", "mean_wishlists": "wishlists", "mean_price": "price_usd",
        "mean_prior_titles": "developer_prior_titles", "mean_prior_rating": "developer_avg_prior_rating",
        "mean_positive_ratio": "positive_ratio", "mean_peak_ccu": "peak_ccu_24h",
        "mean_refund_rate": "refund_rate", "mean_playtime": "median_playtime_24h",
        "mean_marketing": "marketing_score",
    }
    rates = {"demo_rate": "has_demo", "established_rate": "developer_is_established",
             "early_access_rate": "has_early_access"}
    return C.cohort_profile(study.scored, "is_top10", means, rates, "wishlists")


def genre_overrepresentation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k genres most common in the top cohort: top share against share of all launches."""
    return C.category_overrepresentation(LaunchStudy.open(spark, data_dir).scored, "genre", "is_top10", k)


def weekday_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per release weekday against the mean of the daily means."""
    return C.weekday_profile(LaunchStudy.open(spark, data_dir).scored, "release_day_of_week", "score",
                             P.WEEKDAYS)


def checklist_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readiness rule: share of the top cohort and of the rest passing it, and the lift.

    Tests whether each rule of the launch checklist actually separates the
    best launches from the others.
    """
    return rule_pass_rates(LaunchStudy.open(spark, data_dir).scored, checklist_rules(), "is_top10")


def rule_pass_rates(launches: DataFrame, rules: dict[str, Column], cohort: str) -> DataFrame:
    """Per rule: share of the cohort and of the rest passing it, and the lift, in one pass over the launches."""
    # Sizes and passes per cohort are two rows at most, however many launches there are.
    sums = launches.groupBy(F.col(cohort).alias("_top")).agg(
        F.count("*").alias("_n"), *[F.count_if(rule).alias(name) for name, rule in rules.items()])
    long = C.unpivot(sums, list(rules), keep=["_top", "_n"], name="rule", value="passed")
    agg = long.groupBy("rule").agg(
        F.max(F.when(F.col("_top"), F.col("passed") / F.col("_n"))).alias("top_pass_rate"),
        F.max(F.when(~F.col("_top"), F.col("passed") / F.col("_n"))).alias("rest_pass_rate"))
    return agg.select("rule", "top_pass_rate", "rest_pass_rate",
                      F.try_divide(F.col("top_pass_rate"), F.when(F.col("rest_pass_rate") > 0,
                                                                  F.col("rest_pass_rate"))).alias("lift"))


def score_component_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean points each of the five score components adds, for the top cohort and the rest.

    Shows which first-day outcome carries the gap between the cohorts.
    """
    scored = LaunchStudy.open(spark, data_dir).scored
    parts = {}
    for col, weight, kind, cap in P.SCORE_COMPONENTS:
        x = F.col(col).cast("double")
        term = x if kind == "ratio" else F.least(x / F.lit(float(cap)), F.lit(1.0)) if kind == "cap" \
            else F.lit(1.0) - x
        parts[col] = F.lit(float(weight)) * term
    rows = scored.select(F.when(F.col("is_top10"), "top").otherwise("rest").alias("cohort"),
                         *[v.alias(k) for k, v in parts.items()])
    long = C.unpivot(rows, list(parts), keep=["cohort"], name="component", value="points")
    return (long.groupBy("cohort", "component")
            .agg(F.avg("points").alias("mean_points"), F.count(F.lit(1)).alias("n")))
