"""Per-launch derived columns: score, calendar parts, tag features, bins, codes."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from launchlens import preset as P
from launchlens.functions.tags import tag_slug
from launchlens.operators.bins import fixed_bins
from launchlens.operators.score import composite_score
from launchlens.plans.study import LaunchStudy


def launch_outcome_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0-100 composite outcome score of every clean launch (NULL if a metric is missing)."""
    return LaunchStudy.open(spark, data_dir).analysis.select("game_id", "score")


def release_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, quarter, month and weekday name of every clean launch's release date."""
    return LaunchStudy.open(spark, data_dir).analysis.select(
        "game_id", "release_date", "release_year", "release_quarter", "release_month",
        "release_day_of_week")


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-day reviews per hour of every clean launch."""
    return LaunchStudy.open(spark, data_dir).analysis.select("game_id", "review_velocity_per_hour")


def launch_tag_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag count and whole-tag multiplayer, early-access and controller flags."""
    return LaunchStudy.open(spark, data_dir).analysis.select(
        "game_id", "n_tags", "has_multiplayer", "has_early_access", "has_controller_support")


def multi_hot_columns(vocabulary: list[str]) -> list[tuple[str, str]]:
    """(tag, column name) pairs, each name used once.

    A tag whose slug another tag shares gets a checksum of its own spelling, not
    a running number that the next new tag would shift.
    """
    slugs = Counter(tag_slug(tag) for tag in vocabulary)
    return [(tag, f"tag_{tag_slug(tag)}" if slugs[tag_slug(tag)] == 1
             else f"tag_{tag_slug(tag)}_{zlib.crc32(tag.encode()):08x}") for tag in sorted(vocabulary)]


def tag_multi_hot_table(clean: DataFrame, vocabulary: list[str] | None = None) -> DataFrame:
    """One 0/1 column per tag (whole, case-sensitive match) beside game_id.

    Without a vocabulary the distinct tags of the table are used, however many
    there are; they come to the driver because they name the result's columns.
    """
    if vocabulary is None:
        vocabulary = [r["tag"] for r in clean.select(F.explode("tags").alias("tag")).distinct().collect()]
    cols = [F.array_contains("tags", tag).cast("int").alias(name)
            for tag, name in multi_hot_columns(vocabulary)]
    return clean.select("game_id", *cols)


def tag_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot tag columns of every clean launch over the tags in use."""
    return tag_multi_hot_table(LaunchStudy.open(spark, data_dir).clean)


def launch_tags_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launch's tags mapped to the catalog spelling, ignoring case and outer spaces."""
    s = LaunchStudy.open(spark, data_dir)
    return normalized_tags(s.clean, s.tag_catalog)


def normalized_tags(launches: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per launch and tag.  ``launches`` holds a game once, so its repeated tags are dropped without a shuffle."""
    known = catalog.select(F.lower(F.trim("tag")).alias("_k"), F.col("tag").alias("_ctag"), "tag_group")
    texts = launches.select("game_id", F.array_distinct(F.transform("tags", lambda tag: F.trim(tag))).alias("_texts"))
    keyed = texts.select("game_id", "_texts", F.transform("_texts", lambda text: F.lower(text)).alias("_keys"))
    tokens = keyed.select("game_id", "_keys", F.posexplode("_texts").alias("_at", "token"))
    # Spellings that differ in case are one tag if the catalog knows it, and then the first one stands for all.
    tokens = tokens.select("game_id", "token", (F.array_position("_keys", F.lower("token")) == F.col("_at") + 1).alias("_first"))
    # The catalog is a fixed list of store tags (tens of rows), safe to broadcast.
    j = tokens.join(F.broadcast(known), F.lower("token") == F.col("_k"), "left").where("_ctag IS NULL OR _first")
    return j.select("game_id", F.coalesce("_ctag", "token").alias("tag"), "tag_group",
                    F.col("_ctag").isNotNull().alias("in_catalog"))


def uncatalogued_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag texts on clean launches that match no catalog tag, with the games carrying them."""
    norm = launch_tags_normalized(spark, data_dir)
    return norm.where(~F.col("in_catalog")).groupBy("tag").agg(F.count("*").alias("n_launches"))


def success_tier_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success tier (Flop..Elite) of every clean launch's score."""
    return LaunchStudy.open(spark, data_dir).analysis.select(
        "game_id", "score", "success_tier", F.col("tier_index").cast("int").alias("tier_index"))


def price_bracket_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse, fine and script price brackets of every clean launch."""
    return LaunchStudy.open(spark, data_dir).analysis.select(
        "game_id", "price_usd", "price_bin", "price_bin_fine", "price_bin_script")


def experience_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studio-experience bin of every clean launch from its studio's prior titles."""
    return LaunchStudy.open(spark, data_dir).analysis.select(
        "game_id", "developer_prior_titles", "exp_bin",
        F.col("exp_bin_index").cast("int").alias("exp_bin_index"))


def genre_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code of each distinct genre text in code-point order, with launch counts."""
    return LaunchStudy.open(spark, data_dir).genre_codes


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-launch features (doubles, NULL as 0) and the score label of every scored launch."""
    return LaunchStudy.open(spark, data_dir).feature_matrix


def top_decile_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored launches with the interpolated 90th-percentile threshold and their top flag."""
    return LaunchStudy.open(spark, data_dir).scored.select("game_id", "score", "threshold", "is_top10")


def analysis_ready_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields, score, tier and top flag (1/0, NULL unscored) of every clean launch."""
    return LaunchStudy.open(spark, data_dir).analysis.select(
        "game_id", "release_date", "release_year", "release_quarter", "release_month",
        "release_day_of_week", "score", "success_tier", F.col("is_top10").cast("int").alias("is_top10"))


def top_cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches of the top cohort with their key attributes."""
    return LaunchStudy.open(spark, data_dir).scored.where(F.col("is_top10")).select(
        "game_id", "title", "genre", "studio_id", "price_usd", "wishlists", "score")


def checklist_rules() -> dict[str, Column]:
    """The seven launch-readiness rules over the analysis columns; a missing value fails its rule."""
    rules = {
        "rule_track_record": (F.col("developer_prior_titles") >= 3)
        & (F.col("developer_avg_prior_rating") > 0.70),
        "rule_wishlists": F.col("wishlists") > 50000,
        "rule_marketing": F.col("marketing_score") >= 60,
        "rule_demo": F.col("has_demo"),
        "rule_price": (F.col("price_usd") >= 10) & (F.col("price_usd") <= 30),
        "rule_not_early_access": ~F.col("has_early_access"),
        "rule_midweek": F.col("day_index").isin(2, 3, 4),
    }
    return {name: F.coalesce(expr, F.lit(False)) for name, expr in rules.items()}


def readiness_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven launch-readiness rules per clean launch and how many it passes."""
    rules = checklist_rules()
    out = LaunchStudy.open(spark, data_dir).analysis.select("game_id", *[rule.alias(name) for name, rule in rules.items()])
    total = None
    for name in rules:
        term = F.col(name).cast("int")
        total = term if total is None else total + term
    return out.withColumn("n_passed", total.cast("int"))


def top_launches_by_score(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k highest-scoring launches, ties by game id."""
    top = (LaunchStudy.open(spark, data_dir).scored
           .orderBy(F.col("score").desc(), F.col("game_id")).limit(k)
           .select("game_id", "title", "genre", "score"))
    # At most k rows remain, so the rank window is tiny.
    return top.select(F.row_number().over(Window.orderBy(F.col("score").desc(), "game_id"))
                      .cast("int").alias("rank"), "game_id", "title", "genre", "score")


def prepared_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean launches with score, tier and top flag, from the launch feed alone (Parquet or CSV)."""
    s = LaunchStudy.open(spark, data_dir)
    rows = s.clean.select("game_id", "title", "genre", "release_date", "price_usd",
                          F.size("tags").cast("int").alias("n_tags"), composite_score().alias("score"))
    tier, _ = fixed_bins("score", P.TIER_EDGES, P.TIER_LABELS)
    return rows.select("*", tier.alias("success_tier"),
                       (F.col("score") >= F.lit(s.threshold).cast("double")).cast("int").alias("is_top10"))
