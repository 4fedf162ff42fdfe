"""Outputs of the study: CSV exchange files, the summary document and the full run."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlens.plans import cleaning, contrast, explore, features, modeling, planning
from launchlens.plans.contrast import cohort_profile_table
from launchlens.plans.explore import profile_table
from launchlens.plans.modeling import cross_validation_table
from launchlens.plans.study import LaunchStudy
from launchlens.session import new_work_dir
from launchlens.sources.csv import read_csv, write_csv
from launchlens.sources.feeds import CLEAN_LAUNCH_SCHEMA

ROUNDTRIP_COLUMNS = ("game_id", "title", "studio_id", "genre", "release_date", "price_usd", "tags",
                     "wishlists", "demo_conversion_rate", "ingested_at")

EXPORT_EXTRA_SCHEMA = T.StructType([
    T.StructField("release_year", T.IntegerType()),
    T.StructField("release_quarter", T.IntegerType()),
    T.StructField("success_tier", T.StringType()),
    T.StructField("is_top10", T.IntegerType()),
    T.StructField("genre_encoded", T.IntegerType()),
    T.StructField("predicted_score", T.DoubleType()),
    T.StructField("exp_bin", T.StringType()),
    T.StructField("price_bin", T.StringType()),
])

#: Tables that a complete study run must hold.
CHECKED_TABLES = (
    "analysis_ready_launches", "dataset_profile", "numeric_describe", "score_quantiles", "genre_value_counts",
    "tier_distribution", "score_histogram", "paid_price_histogram", "genre_score_stats", "genre_year_score_stats",
    "monthly_release_trend", "weekday_score_profile", "price_bracket_score_stats", "score_box_by_discount",
    "score_box_by_studio_type", "prior_titles_mean_score", "studio_launch_summary", "wishlist_decile_top_rate",
    "score_wishlist_grid", "rating_score_trend", "trend_residual_histogram", "discount_score_rank_test",
    "target_correlations", "top_feature_correlation_matrix", "readiness_score_model", "model_cross_validation",
    "model_feature_importance", "model_residual_histogram", "cohort_rank_tests", "cohort_comparison",
    "cohort_profile", "flag_prevalence_gap", "tag_enrichment", "genre_overrepresentation", "wishlist_log_density",
    "experience_top_rate", "price_top_rate", "readiness_checklist", "enriched_launch_export",
)


def csv_roundtrip(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as headered CSV to ``path`` (overwriting) and read it back with ``schema``."""
    write_csv(df.select(*[f.name for f in schema.fields]), path)
    return read_csv(df.sparkSession, path, schema)


def launch_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean launch table written as CSV and read back with its declared schema."""
    s = LaunchStudy.open(spark, data_dir)
    back = csv_roundtrip(s.clean, new_work_dir(spark, "clean-csv"), CLEAN_LAUNCH_SCHEMA)
    return back.select(*ROUNDTRIP_COLUMNS)


def enriched_launch_table(study: LaunchStudy) -> DataFrame:
    """Clean columns plus tier, top flag, genre code, readiness prediction and brackets."""
    a = study.analysis
    pred = study.predictions.select("game_id", "predicted_score")
    j = a.join(pred, "game_id", "left")
    return j.select(*[f.name for f in CLEAN_LAUNCH_SCHEMA.fields],
                    "release_year", "release_quarter", "success_tier",
                    F.col("is_top10").cast("int").alias("is_top10"), "genre_encoded", "predicted_score",
                    "exp_bin", F.col("price_bin_fine").alias("price_bin"))


def enriched_launch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched clean table as headered CSV and return the rows read back."""
    s = LaunchStudy.open(spark, data_dir)
    schema = T.StructType(CLEAN_LAUNCH_SCHEMA.fields + EXPORT_EXTRA_SCHEMA.fields)
    back = csv_roundtrip(enriched_launch_table(s), new_work_dir(spark, "enriched-export"), schema)
    return back.select("game_id", *[f.name for f in EXPORT_EXTRA_SCHEMA.fields])


def summary_document(study: LaunchStudy, top_features: int = 5) -> DataFrame:
    """One row that nests the study's own tables.

    ``dataset`` is the dataset profile, ``validation`` the held-out metrics per fold, ``features`` the
    most important model features and ``cohorts`` the profiles of the top launches and the rest.
    """
    def nested(table: DataFrame, name: str, first: str) -> DataFrame:
        columns = [first, *(c for c in table.columns if c != first)]
        return table.agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))

    profile = profile_table(study)
    return (profile.select(F.struct(*profile.columns).alias("dataset"))
            .crossJoin(nested(cross_validation_table(study), "validation", "fold"))
            .crossJoin(nested(study.importances.where(F.col("rank") <= top_features), "features", "rank"))
            .crossJoin(nested(cohort_profile_table(study), "cohorts", "cohort")))


def study_summary_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary document as JSON and return it read back."""
    s = LaunchStudy.open(spark, data_dir)
    doc = summary_document(s)
    path = new_work_dir(spark, "summary")
    doc.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(doc.schema).json(path)


def study_result_tables() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every result table by name: the public functions of (spark, data_dir) in the study's modules."""
    return {name: table for module in (cleaning, contrast, explore, features, modeling, planning)
            for name, table in inspect.getmembers(module, inspect.isfunction)
            if table.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(table).parameters)[:2] == ["spark", "data_dir"]}


def run_study(spark: SparkSession, data_dir: str, out_dir: str, model_params: dict | None = None) -> DataFrame:
    """Run the whole study and write every result table, the summary and the export.

    Result tables go to ``out_dir/<name>`` as Parquet, the summary document as
    JSON and the enriched table as CSV.  Returns one row per written output.
    """
    s = LaunchStudy.open(spark, data_dir, model_params)
    # Build every shared study table once, in this thread, before the result
    # tables (which only read them) are written as concurrent Spark jobs.
    s.prepare_all()

    def write(item):
        name, fn = item
        path = f"{out_dir}/{name}"
        fn(spark, data_dir).write.mode("overwrite").parquet(path)
        return (name, "parquet", path)

    with ThreadPoolExecutor(max_workers=8) as pool:
        written = list(pool.map(write, study_result_tables().items()))
    doc_path = f"{out_dir}/summary_document"
    summary_document(s).coalesce(1).write.mode("overwrite").json(doc_path)
    written.append(("summary_document", "json", doc_path))
    schema = T.StructType(CLEAN_LAUNCH_SCHEMA.fields + EXPORT_EXTRA_SCHEMA.fields)
    export_path = f"{out_dir}/enriched_launches_csv"
    write_csv(enriched_launch_table(s).select(*schema.fieldNames()), export_path)
    written.append(("enriched_launch_export", "csv", export_path))
    return spark.createDataFrame(written, "output string, format string, path string")


def launch_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study written to a fresh output folder; one row per output with its row count."""
    out_dir = new_work_dir(spark, "study-output")
    read_export = lambda path: read_csv(spark, path, T.StructType(CLEAN_LAUNCH_SCHEMA.fields + EXPORT_EXTRA_SCHEMA.fields))
    listing = run_study(spark, data_dir, out_dir).collect()
    counts = []
    for r in listing:
        reader = {"parquet": spark.read.parquet, "json": spark.read.json, "csv": read_export}[r["format"]]
        n = reader(r["path"]).count()
        counts.append((r["output"], r["format"], r["path"], n))
    return spark.createDataFrame(counts, "output string, format string, path string, n_rows long")


def study_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study and count the rows of each of its ``CHECKED_TABLES`` as read back from storage."""
    counts = {r["output"]: r["n_rows"] for r in launch_study_run(spark, data_dir).collect()}
    return spark.createDataFrame([(name, counts[name]) for name in CHECKED_TABLES], "table_name string, n_rows long")
