"""Exploration tables: profile, distributions, group statistics and rates per bin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchlens import preset as P
from launchlens.functions.numeric import safe_div
from launchlens.operators.bins import edges_bin_index
from launchlens.operators.cohorts import rate_by_bin
from launchlens.operators.distributions import box_stats, count_grid, density_histogram, describe_numeric, histogram
from launchlens.operators.numbering import with_position
from launchlens.operators.score import composite_score
from launchlens.operators.quantiles import assert_distinct_edges, exact_quantiles, quantile_edges
from launchlens.plans.study import LaunchStudy
from launchlens.sources.feeds import CLEAN_LAUNCH_SCHEMA


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: size, studios, release range, mean and P90 score, median price, shares."""
    return profile_table(LaunchStudy.open(spark, data_dir))


def profile_table(study: LaunchStudy) -> DataFrame:
    """The dataset profile of one study."""
    a = study.analysis
    base = a.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("studio_id").alias("n_studios"),
        F.min("release_date").alias("first_release"), F.max("release_date").alias("last_release"),
        F.avg("score").alias("mean_score"),
        (F.avg(F.coalesce(F.col("is_f2p"), F.lit(False)).cast("double")) * 100).alias("pct_free"),
        (F.avg(F.col("has_early_access").cast("double")) * 100).alias("pct_early_access"))
    med = exact_quantiles(a, "price_usd", [0.5], ["median_price"], method="ranks")
    return base.crossJoin(med).select(
        "n_rows", F.lit(len(CLEAN_LAUNCH_SCHEMA.fields)).cast("int").alias("n_columns"),
        "n_studios", "first_release", "last_release", "mean_score",
        F.lit(study.threshold).cast("double").alias("p90_score"), "median_price", "pct_free",
        "pct_early_access")


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of eight key columns."""
    return describe_numeric(LaunchStudy.open(spark, data_dir).analysis, P.DESCRIBE_COLUMNS)


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median and 90th percentile of the scores."""
    scored = LaunchStudy.open(spark, data_dir).scored
    q = exact_quantiles(scored, "score", [0.5, 0.9], ["median", "p90"])
    return scored.agg(F.count(F.lit(1)).alias("n_scored")).crossJoin(q)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile from a bounded-memory quantile sketch."""
    # Scored from the clean table: the analysis table's top flag needs exact quantiles first.
    scored = LaunchStudy.open(spark, data_dir).clean.select(composite_score().alias("score")).where("score IS NOT NULL")
    q = F.percentile_approx("score", [0.5, 0.9], 10_000)
    return scored.agg(F.count(F.lit(1)).alias("n_scored"), q.alias("_q")).select(
        "n_scored", F.col("_q")[0].cast("double").alias("median"),
        F.col("_q")[1].cast("double").alias("p90"))


def approx_distinct_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches and an approximate distinct-studio count (HyperLogLog++) per genre."""
    a = LaunchStudy.open(spark, data_dir).clean
    return (a.where(F.col("genre").isNotNull() & F.col("studio_id").isNotNull()).groupBy("genre")
            .agg(F.count(F.lit(1)).alias("n_launches"),
                 F.approx_count_distinct("studio_id", 0.01).cast("double").alias("approx_studios")))


def genre_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches per genre text with share and frequency rank."""
    a = LaunchStudy.open(spark, data_dir).clean.where(F.col("genre").isNotNull())
    per = a.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    # One row per genre: the share and rank windows run over a small table.
    return per.select("genre", "n", (F.col("n") / F.sum("n").over(w)).alias("share"),
                      F.row_number().over(Window.orderBy(F.col("n").desc(), "genre"))
                      .cast("int").alias("rank"))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored launches per success tier, all five tiers, percent of all scored rows."""
    scored = LaunchStudy.open(spark, data_dir).scored
    per = scored.groupBy("tier_index").agg(F.count(F.lit(1)).alias("n"))
    total = scored.agg(F.count(F.lit(1)).alias("_total"))
    domain = spark.createDataFrame([(i + 1, t) for i, t in enumerate(P.TIER_LABELS)],
                                   "tier_index int, success_tier string")
    return (domain.join(per, "tier_index", "left")
            .select("tier_index", "success_tier", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .crossJoin(total)
            .select("tier_index", "success_tier", "n",
                    (F.lit(100.0) * safe_div(F.col("n"), F.col("_total"))).alias("pct"))
            .orderBy("tier_index"))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of scores over their observed range, empty bins kept."""
    return histogram(LaunchStudy.open(spark, data_dir).scored, "score", bins).drop("_group_n")


def paid_price_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the prices of paid launches."""
    paid = LaunchStudy.open(spark, data_dir).clean.where(F.col("price_usd") > 0)
    return histogram(paid, "price_usd", bins).drop("_group_n")


def _log_wishlists(df: DataFrame) -> DataFrame:
    return df.where(F.col("wishlists").isNotNull()).withColumn(
        "log_wishlists", F.log10(F.greatest(F.col("wishlists").cast("double"), F.lit(1.0))))


def _cohort_name() -> F.Column:
    return F.when(F.col("is_top10"), "top").otherwise("rest")


def wishlist_log_density(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Density histogram of log10 wishlists per cohort, each over its own range."""
    rows = _log_wishlists(LaunchStudy.open(spark, data_dir).scored).withColumn("cohort", _cohort_name())
    return density_histogram(rows, "log_wishlists", bins, by=["cohort"])


def score_box_by_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of scores with and without a launch discount."""
    return box_stats(LaunchStudy.open(spark, data_dir).scored, "score", ["has_launch_discount"])


def score_box_by_studio_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of scores for established studios, the others and unknown studios."""
    return box_stats(LaunchStudy.open(spark, data_dir).scored, "score", ["developer_is_established"])


def genre_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score mean, median, std and a 0.3-std band per genre, ranked, with the overall mean."""
    rows = LaunchStudy.open(spark, data_dir).scored.where(F.col("genre").isNotNull())
    per = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"),
                                    F.stddev_samp("score").alias("std"))
    med = exact_quantiles(rows, "score", [0.5], ["median"], by=["genre"])
    overall = rows.agg(F.avg("score").alias("overall_mean"))
    j = per.join(med, "genre").crossJoin(overall)
    return j.select("genre", "n", "mean", "median", "std",
                    (F.col("mean") - 0.3 * F.col("std")).alias("band_lo"),
                    (F.col("mean") + 0.3 * F.col("std")).alias("band_hi"), "overall_mean",
                    F.row_number().over(Window.orderBy(F.col("mean").desc(), "genre"))
                    .cast("int").alias("rank"))


def prior_titles_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per count of the studio's prior titles."""
    rows = LaunchStudy.open(spark, data_dir).scored.where(F.col("developer_prior_titles").isNotNull())
    return rows.groupBy("developer_prior_titles").agg(F.count(F.lit(1)).alias("n"),
                                                      F.avg("score").alias("mean_score"))


def price_bracket_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score mean, std and band per non-empty coarse price bracket."""
    rows = LaunchStudy.open(spark, data_dir).scored.where(F.col("price_bin").isNotNull())
    per = rows.groupBy("price_bin", "price_bin_index").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean"), F.stddev_samp("score").alias("std"))
    return per.select("price_bin", F.col("price_bin_index").cast("int").alias("bin_index"), "n", "mean",
                      "std", (F.col("mean") - 0.3 * F.col("std")).alias("band_lo"),
                      (F.col("mean") + 0.3 * F.col("std")).alias("band_hi"))


def experience_top_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-cohort rate per studio-experience bin against the 10% baseline."""
    return rate_by_bin(LaunchStudy.open(spark, data_dir).scored, "exp_bin", "exp_bin_index", "is_top10")


def price_top_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-cohort rate per fine price bracket against the 10% baseline."""
    return rate_by_bin(LaunchStudy.open(spark, data_dir).scored, "price_bin_fine",
                       "price_bin_fine_index", "is_top10")


def wishlist_decile_rows(study: LaunchStudy) -> DataFrame:
    """Scored launches with their wishlist decile 1..10."""
    rows = study.scored.where(F.col("wishlists").isNotNull())
    edges = quantile_edges(rows, "wishlists", 10, method="ranks").cache()
    try:
        assert_distinct_edges(edges)
        edge_list = edges.collect()[0]["edges"]
    finally:
        edges.unpersist()
    lit_edges = F.array(*[F.lit(float(e)) for e in edge_list])
    return rows.withColumn("decile", edges_bin_index("wishlists", lit_edges))


def wishlist_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wishlist decile D1..D10 of every scored launch on interpolated quantile edges."""
    d = wishlist_decile_rows(LaunchStudy.open(spark, data_dir))
    return d.select("game_id", "wishlists", "decile",
                    F.concat(F.lit("D"), F.col("decile").cast("string")).alias("label"))


def wishlist_decile_top_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, wishlist range and top-cohort rate per wishlist decile."""
    d = wishlist_decile_rows(LaunchStudy.open(spark, data_dir))
    per = d.groupBy("decile").agg(
        F.count(F.lit(1)).alias("n"), F.min("wishlists").alias("min_wishlists"),
        F.max("wishlists").alias("max_wishlists"),
        (F.avg(F.col("is_top10").cast("double")) * 100).alias("top_rate_pct"))
    domain = spark.range(1, 11).select(F.col("id").cast("int").alias("decile"))
    return (domain.join(per, "decile", "left")
            .select("decile", F.concat(F.lit("D"), F.col("decile").cast("string")).alias("label"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"), "min_wishlists", "max_wishlists",
                    "top_rate_pct", (F.col("top_rate_pct") > 10).alias("above_baseline"))
            .orderBy("decile"))


def demo_conversion_top_rate(spark: SparkSession, data_dir: str, q: int = 5) -> DataFrame:
    """Top-cohort rate and mean score per quintile of demo conversion, for launches with a demo.

    Asks whether a demo that turns more of its players into wishlists goes with
    a better launch.  Quintiles use interpolated quantile edges, right-closed
    with the minimum in the first, so equal rates share a quintile; repeated
    edges raise instead of returning empty quintiles.
    """
    rows = LaunchStudy.open(spark, data_dir).scored.where(
        F.coalesce(F.col("has_demo"), F.lit(False)) & F.col("demo_conversion_rate").isNotNull())
    edges = quantile_edges(rows, "demo_conversion_rate", q, method="ranks").cache()
    try:
        assert_distinct_edges(edges)
        edge_list = edges.collect()[0]["edges"]
    finally:
        edges.unpersist()
    lit_edges = F.array(*[F.lit(float(e)) for e in edge_list])
    binned = rows.withColumn("quintile", edges_bin_index("demo_conversion_rate", lit_edges))
    per = binned.groupBy("quintile").agg(
        F.count(F.lit(1)).alias("n"), F.min("demo_conversion_rate").alias("min_conversion"),
        F.max("demo_conversion_rate").alias("max_conversion"), F.avg("score").alias("mean_score"),
        (F.avg(F.col("is_top10").cast("double")) * 100).alias("top_rate_pct"))
    domain = spark.range(1, q + 1).select(F.col("id").cast("int").alias("quintile"))
    return (domain.join(per, "quintile", "left")
            .select("quintile", F.concat(F.lit("Q"), F.col("quintile").cast("string")).alias("label"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"), "min_conversion", "max_conversion",
                    "mean_score", "top_rate_pct", (F.col("top_rate_pct") > 10).alias("above_baseline"))
            .orderBy("quintile"))


def score_wishlist_grid(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Count grid of score against log10 wishlists with the top-cohort share per cell."""
    return count_grid(_log_wishlists(LaunchStudy.open(spark, data_dir).scored), "log_wishlists", "score", bins,
                      top_share="is_top10")


def score_driver_grids(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Count grids of score against first-day reviews (log10) and the studio's titles and rating."""
    scored = LaunchStudy.open(spark, data_dir).scored
    drivers = {"reviews_24h": F.log10(F.greatest(F.col("reviews_24h").cast("double"), F.lit(1.0))),
               "developer_prior_titles": F.col("developer_prior_titles"),
               "developer_avg_prior_rating": F.col("developer_avg_prior_rating")}
    points = F.array(*[F.struct(F.lit(name).alias("driver"), F.when(F.col(name).isNotNull(), x.cast("double")).alias("x"))
                       for name, x in drivers.items()])
    rows = scored.select("score", "positive_ratio", F.inline(points))
    return count_grid(rows, "x", "score", bins, ["driver"], mean_positive_ratio="positive_ratio")


def studio_launch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per studio id: scored launches, mean score and top-cohort count and rate.

    A grouped aggregation with map-side combine, so a studio holding a large
    share of all launches is reduced in every map task before the shuffle.
    """
    rows = LaunchStudy.open(spark, data_dir).scored.where(F.col("studio_id").isNotNull())
    per = rows.groupBy("studio_id").agg(
        F.first("developer", ignorenulls=True).alias("developer"),
        F.count(F.lit(1)).alias("n_launches"), F.avg("score").alias("mean_score"),
        F.count(F.when(F.col("is_top10"), 1)).alias("n_top"))
    return per.withColumn("top_rate", F.col("n_top") / F.col("n_launches"))


def genre_year_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches, mean score and top-cohort share per genre and release year."""
    rows = LaunchStudy.open(spark, data_dir).scored.where(F.col("genre").isNotNull())
    return rows.groupBy("genre", "release_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg(F.col("is_top10").cast("double")).alias("top_share"))


def studio_track_record_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches, mean score and top-cohort share per studio-experience bin and release year.

    Shows whether a longer track record pays off the same way in every year.
    Launches outside the experience bins (no prior titles, more than thirty,
    or no known studio) form the group with a NULL bin, so every scored
    launch is counted once.
    """
    rows = LaunchStudy.open(spark, data_dir).scored
    return rows.groupBy("exp_bin_index", "exp_bin", "release_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg(F.col("is_top10").cast("double")).alias("top_share"))


def discount_depth_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per launch discount percentage: launches, mean and exact median score, top-cohort share.

    Splits the with/without-discount contrast by how deep the discount was.
    The median is an exact interpolated quantile per discount level (scores
    have two decimals, so each level's buffer holds at most 10,001 values).
    """
    rows = LaunchStudy.open(spark, data_dir).scored
    stats = rows.groupBy("launch_discount_pct").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
        F.avg(F.col("is_top10").cast("double")).alias("top_share"))
    med = exact_quantiles(rows, "score", [0.5], ["median_score"], by=["launch_discount_pct"])
    return (stats.join(med, stats["launch_discount_pct"].eqNullSafe(med["launch_discount_pct"]), "left")
            .select(stats["launch_discount_pct"], "n", "mean_score", "median_score", "top_share"))


def monthly_release_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean releases, free releases, scored releases and mean score per release month."""
    a = LaunchStudy.open(spark, data_dir).analysis
    return a.groupBy(F.trunc("release_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_releases"), F.count(F.when(F.col("price_usd") == 0, 1)).alias("n_free"),
        F.count("score").alias("n_scored"), F.avg("score").alias("mean_score"))


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tag on clean launches (case-sensitive), its use count and sorted position."""
    tags = LaunchStudy.open(spark, data_dir).clean.select(F.explode("tags").alias("tag"))
    per = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n_launches"))
    return with_position(per, ["tag"]).withColumn("position", F.col("position").cast("int"))
