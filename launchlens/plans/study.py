"""LaunchStudy: the cleaned, scored and enriched launch tables, built once per run.

The raw feed is collapsed to the latest revision of each game and checked
against the validation rules in one shuffle, and that result is written.
The clean and quarantine tables are scans of it, and the analysis-ready
table (calendar fields, score, tag flags, studio history, tier, top flag,
brackets) is written once more so every result table starts from a short,
column-pruned Parquet scan instead of re-running the cleaning plan.  Written
tables also cut the lineage, so a lost executor recomputes from them, not
from the raw feed.

The tables and the fitted model stay in a shared folder named by the input's
fingerprint, so a later session over the same feeds builds and fits nothing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens import preset as P
from launchlens.functions.dates import weekday_index, weekday_name
from launchlens.functions.tags import has_any_tag
from launchlens.operators.bins import fixed_bins
from launchlens.operators.boosting import BoostedTrees
from launchlens.operators.joins import lookup_join
from launchlens.operators.latest import latest_per_key
from launchlens.operators.model import (cross_validated_predictions, feature_importances,
                                        feature_matrix, fit_readiness_model, quantile_strata,
                                        stratified_folds, time_backtest)
from launchlens.operators.numbering import with_position
from launchlens.operators.quantiles import exact_quantiles
from launchlens.operators.score import composite_score, rate_per_period
from launchlens.operators.stats import rank_sum_test, target_correlations
from launchlens.operators.validate import build_clean_from_latest, with_reject_reason
from launchlens.session import new_work_dir
from launchlens.sources.feeds import (launch_source, read_launches, read_studios, read_tag_catalog,
                                      read_unreadable_launches, table_path)
from launchlens.sources.files import fingerprint
from launchlens.sources.store import ResultStore, durable_dir

#: Raised when the definition of a written table changes, so that no older one is read in its place.
TABLES_VERSION = 3
_OPEN: dict = {}


class LaunchStudy:
    """Tables of one study run over ``data_dir``; written tables go to ``work_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 model_params: dict | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.store = ResultStore(spark, work_dir or new_work_dir(spark, "study"))
        self.model_params = model_params

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, model_params: dict | None = None) -> "LaunchStudy":
        """The study of an input folder, shared by all sessions with the same checkpoint folder.

        A changed input file or other ``model_params`` lead to a study of their own.  Without
        ``model_params`` a session goes on with the study that it has open.
        """
        stamp = tuple(fingerprint(spark, path) for path in (
            launch_source(spark, data_dir), table_path(data_dir, "studios"), table_path(data_dir, "tag_catalog")))
        key = (id(spark), spark.sparkContext.applicationId, data_dir, stamp)
        study = _OPEN.get(key)
        if study is None or model_params not in (None, study.model_params):
            settings = {k: v for k, v in vars(P).items() if k.isupper()}
            folder = durable_dir(spark, "study", data_dir, stamp, model_params or P.GBT_PARAMS, settings, TABLES_VERSION)
            study = _OPEN[key] = cls(spark, data_dir, folder, model_params)
        return study

    def prepare_all(self) -> None:
        """Build every written table and the model now, one after another.

        Afterwards result tables only read finished tables, so they can be
        computed from several threads at once.
        """
        for name in ("unreadable", "quarantine", "clean", "studio_latest", "genre_codes", "threshold", "analysis",
                     "scored", "feature_matrix", "folds", "model", "predictions", "oof_predictions",
                     "importances", "backtest", "cohort_tests", "score_correlations"):
            getattr(self, name)

    # ---- feeds -------------------------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        return read_launches(self.spark, self.data_dir)

    @cached_property
    def studios_feed(self) -> DataFrame:
        return read_studios(self.spark, self.data_dir)

    @cached_property
    def tag_catalog(self) -> DataFrame:
        return read_tag_catalog(self.spark, self.data_dir)

    # ---- cleaning ----------------------------------------------------------------------
    @cached_property
    def latest(self) -> DataFrame:
        """Latest revision of every game, as stored (a plan; not written)."""
        return latest_per_key(self.raw, "game_id", "ingested_at")

    @cached_property
    def latest_checked(self) -> DataFrame:
        """Latest revisions with the first failed rule (written once)."""
        return self.store.table("latest_checked", lambda: with_reject_reason(self.latest))

    @cached_property
    def quarantine(self) -> DataFrame:
        """Latest revisions that fail validation, all source columns and the reason (written)."""
        return self.store.table("quarantine", lambda: self.latest_checked.where(F.col("reason").isNotNull()))

    @cached_property
    def unreadable(self) -> DataFrame:
        """Records of a CSV feed with text that is no launch, with the columns at fault (written)."""
        return self.store.table("unreadable", lambda: read_unreadable_launches(self.spark, self.data_dir))

    @cached_property
    def clean(self) -> DataFrame:
        """The clean launch table (written)."""
        return self.store.table("clean", lambda: build_clean_from_latest(self.latest_checked))

    @cached_property
    def studio_latest(self) -> DataFrame:
        """Latest attributes of every studio (written once; several jobs look it up)."""
        return self.store.table("studio_latest", lambda: latest_per_key(self.studios_feed, "studio_id", "updated_at"))

    @cached_property
    def studio_dim(self) -> DataFrame:
        return self.studio_latest.where(F.col("studio_id").isNotNull()).select(
            "studio_id", F.col("studio_name").alias("developer"),
            F.col("prior_titles").alias("developer_prior_titles"),
            F.col("years_active").alias("developer_years_active"),
            F.col("avg_prior_rating").alias("developer_avg_prior_rating"),
            F.col("is_established").alias("developer_is_established"))

    @cached_property
    def genre_codes(self) -> DataFrame:
        """Distinct genre text with its 0-based code-point rank and launch count."""
        per = (self.clean.where(F.col("genre").isNotNull()).groupBy("genre")
               .agg(F.count(F.lit(1)).alias("n_launches")))
        coded = lambda: with_position(per, ["genre"], "genre_encoded")
        return self.store.table("genre_codes", lambda: coded().select(
            "genre", F.col("genre_encoded").cast("int").alias("genre_encoded"), "n_launches"))

    @cached_property
    def threshold(self) -> float | None:
        """Interpolated 90th percentile of the scores of clean launches."""
        scores = lambda: self.clean.select(composite_score().alias("score"))
        row = self.store.table("threshold", lambda: exact_quantiles(scores(), "score", [P.TOP_QUANTILE], ["p90"])).first()
        return row["p90"] if row else None

    @cached_property
    def analysis(self) -> DataFrame:
        """Clean launches with every derived study column (written once)."""
        return self.store.table("analysis", self._derived_columns)

    def _derived_columns(self) -> DataFrame:
        c = self.clean
        tier_label, tier_idx = fixed_bins("score", P.TIER_EDGES, P.TIER_LABELS)
        price_label, price_idx = fixed_bins("price_usd", P.PRICE_EDGES, P.PRICE_LABELS)
        fine_label, fine_idx = fixed_bins("price_usd", P.PRICE_FINE_EDGES, P.PRICE_FINE_LABELS)
        script_label, _ = fixed_bins("price_usd", P.PRICE_SCRIPT_EDGES, P.PRICE_LABELS)
        exp_label, exp_idx = fixed_bins("developer_prior_titles", P.EXPERIENCE_EDGES,
                                        P.EXPERIENCE_LABELS)
        thr = self.threshold
        thr_col = F.lit(thr).cast("double") if thr is not None else F.lit(None).cast("double")
        derived = c.withColumns({
            "release_year": F.year("release_date").cast("int"),
            "release_quarter": F.quarter("release_date").cast("int"),
            "release_month": F.month("release_date").cast("long"),
            "release_day_of_week": weekday_name("release_date"),
            "day_index": weekday_index("release_date").cast("int"),
            "score": composite_score(),
            "review_velocity_per_hour": rate_per_period("reviews_24h", 24.0),
            "n_tags": F.size("tags").cast("int"),
            **{name: has_any_tag("tags", tags) for name, tags in P.TAG_FLAG_RULES.items()},
        })
        enriched = lookup_join(derived, self.studio_dim, "studio_id", "left")
        coded = lookup_join(enriched, self.genre_codes.select("genre", "genre_encoded"), "genre", "left")
        return coded.withColumns({
            "success_tier": tier_label, "tier_index": tier_idx,
            "threshold": thr_col,
            "is_top10": F.when(F.col("score").isNotNull(), F.col("score") >= thr_col),
            "price_bin": price_label, "price_bin_index": price_idx,
            "price_bin_fine": fine_label, "price_bin_fine_index": fine_idx,
            "price_bin_script": script_label,
            "exp_bin": exp_label, "exp_bin_index": exp_idx,
        })

    @cached_property
    def scored(self) -> DataFrame:
        return self.analysis.where(F.col("score").isNotNull())

    @cached_property
    def cohort_tests(self) -> DataFrame:
        """Rank-sum tests and cohort means of the comparison metrics, top against rest (written).

        Both the rank-test table and the cohort comparison read it, so the
        bucketed ranking runs once per study.
        """
        return self.store.table("cohort_tests", lambda: rank_sum_test(self.scored, P.COMPARE_METRICS, "is_top10"))

    @cached_property
    def score_correlations(self) -> DataFrame:
        """Pearson r of the correlation features with the score, ranked (written; 21 rows).

        The ranked table and the top-feature matrix both read it.
        """
        return self.store.table("score_correlations", lambda: target_correlations(self.scored, P.CORRELATION_FEATURES, "score"))

    # ---- model -------------------------------------------------------------------------
    @cached_property
    def feature_matrix(self) -> DataFrame:
        return self.store.table("feature_matrix", lambda: feature_matrix(self.analysis, "game_id", P.MODEL_FEATURES, "score"))

    @cached_property
    def folds(self) -> DataFrame:
        strata = lambda: quantile_strata(self.scored.select("game_id", "score"), "score", P.N_STRATA)
        return self.store.table("folds", lambda: stratified_folds(strata(), "game_id", "stratum", P.N_FOLDS, P.FOLD_SEED))

    @cached_property
    def model(self) -> BoostedTrees:
        """The readiness model as loaded from its folder; it is fitted only if no session has saved it."""
        fit = lambda: fit_readiness_model(self.feature_matrix, P.MODEL_FEATURES, self.model_params)
        path = self.store.find("readiness_model") or self.store.keep(
            "readiness_model", lambda new: fit().save(self.spark, new))
        return BoostedTrees.load(self.spark, path)

    @cached_property
    def backtest(self) -> DataFrame:
        """Errors of models fitted on earlier years, per year predicted."""
        years = lambda: self.scored.select("game_id", "release_year")
        by_year = lambda: self.store.table("by_year", lambda: self.feature_matrix.join(years(), "game_id"))
        return self.store.table("backtest", lambda: time_backtest(
            by_year(), "release_year", P.MODEL_FEATURES, self.model_params))

    @cached_property
    def predictions(self) -> DataFrame:
        return self.store.table("predictions", lambda: self.model.transform(self.feature_matrix).select(
            "game_id", F.col("label").alias("score"), F.col("prediction").alias("predicted_score")))

    @cached_property
    def oof_predictions(self) -> DataFrame:
        """Every scored launch as predicted by the model fitted without its fold (written)."""
        return self.store.table("oof_predictions", lambda: cross_validated_predictions(
            self.feature_matrix, self.folds, "game_id", P.MODEL_FEATURES, P.N_FOLDS, self.model_params))

    @cached_property
    def importances(self) -> DataFrame:
        return feature_importances(self.model, P.MODEL_FEATURES)
