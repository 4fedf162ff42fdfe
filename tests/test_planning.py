"""Planning tables, grids, tag pairs and CSV input on hand-worked rows."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from launchlens.operators.joins import lookup_join
from launchlens.plans import contrast, features
from launchlens.plans.study import LaunchStudy
from launchlens.sources.csv import write_csv
from launchlens.sources.feeds import read_launches

SMALL_MODEL = {"n_trees": 5, "max_depth": 3}


def test_null_keys_join_nothing_apart_from_the_shuffle(spark):
    facts = spark.createDataFrame([(None, i) for i in range(5)] + [(1, 9), (7, 8)], "k int, v int")
    dim = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "k int, name string")
    for how, rows in (("left", 7), ("inner", 1)):
        got = lookup_join(facts, dim, "k", how, max_broadcast_rows=1, hot_key_rows=100).collect()
        assert len(got) == rows and [tuple(r) for r in got if r["name"]] == [(1, 9, "one")]


def test_csv_gives_the_study_of_the_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_launches(spark, folder)
    write_csv(raw.select(*reversed(raw.columns)), f"{tmp_path}/game_launches.csv")
    table, csv = (features.prepared_launches(spark, d) for d in (folder, str(tmp_path)))
    assert csv.count() == table.count() > 0
    empty = table.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in table.dtypes])
    assert csv.exceptAll(empty).count() == 0


def test_trend_line_points(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    line = contrast.rating_score_trend(spark, folder).first()
    points = contrast.rating_trend_line(spark, folder).orderBy("point").collect()
    assert len(points) == 100 and points[0]["prior_rating"] == 0.2 and points[99]["prior_rating"] == pytest.approx(1.0)
    assert points[99]["fitted_score"] == pytest.approx(line["intercept"] + line["slope"])
