"""Summary document and enriched CSV export of one study, on a small model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlens.plans.outputs import (EXPORT_EXTRA_SCHEMA, csv_roundtrip, enriched_launch_table,
                                      run_study, study_result_tables, summary_document)
from launchlens.plans.study import LaunchStudy
from launchlens.sources.feeds import CLEAN_LAUNCH_SCHEMA

SMALL_MODEL = {"n_trees": 5, "max_depth": 3}


@pytest.fixture(scope="module")
def study(spark, data_root):
    return LaunchStudy(spark, os.path.join(data_root, "sf0.001"), model_params=SMALL_MODEL)


def test_study_run_writes_every_table(spark, data_root, tmp_path):
    listing = run_study(spark, os.path.join(data_root, "sf0.001"), str(tmp_path), SMALL_MODEL).collect()
    names = {r["output"] for r in listing}
    assert {"cohort_rank_tests", "monthly_release_trend", "demo_conversion_top_rate", "tag_multi_hot",
            "summary_document", "enriched_launch_export"} <= names == {*study_result_tables(), "summary_document",
                                                                   "enriched_launch_export"}
    for r in listing:
        if r["format"] == "parquet":
            assert spark.read.parquet(r["path"]).columns, r["output"]


def test_enriched_export_reads_back_equal(study, tmp_path):
    table = enriched_launch_table(study)
    schema = T.StructType(CLEAN_LAUNCH_SCHEMA.fields + EXPORT_EXTRA_SCHEMA.fields)
    back = csv_roundtrip(table, str(tmp_path / "export"), schema)
    assert back.count() == table.count() == study.clean.count()
    cols = schema.fieldNames()
    assert back.select(*cols).exceptAll(table.select(*cols)).count() == 0
    assert table.select(*cols).exceptAll(back.select(*cols)).count() == 0
    scored_without_prediction = table.where(F.col("is_top10").isNotNull() & F.col("predicted_score").isNull())
    assert scored_without_prediction.count() == 0
