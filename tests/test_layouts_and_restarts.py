"""Feeds in folders, merges after a stop, NULL groups and many tags."""

from __future__ import annotations

import math
import os
import shutil

import pytest
from pyspark.sql import functions as F

from launchlens.functions.numeric import ratio_or_inf
from launchlens.functions.tags import parse_tag_list
from launchlens.operators.merge import BUCKET_COL, clean_from_table, upsert_latest
from launchlens.operators.quantiles import exact_quantiles
from launchlens.plans.features import multi_hot_columns, tag_multi_hot_table
from launchlens.plans.streams import launch_stream_latest, stream_ingest_hourly
from launchlens.sources.feeds import read_launches


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_folder_feed_like_one_file(spark, data_root, tmp_path):
    one_file = os.path.join(data_root, "sf0.001")
    read_launches(spark, one_file).repartition(3).write.parquet(f"{tmp_path}/game_launches.parquet")
    for query in (launch_stream_latest, stream_ingest_hourly):
        rows = _rows(query(spark, str(tmp_path)))
        assert rows and rows == _rows(query(spark, one_file))


def test_a_stopped_merge_is_replayed_without_loss(spark, data_root, tmp_path):
    feed = read_launches(spark, os.path.join(data_root, "sf0.001"))
    table, staging = f"{tmp_path}/table", f"{tmp_path}/staging"
    upsert_latest(spark, table, feed, staging, n_buckets=4)
    whole = _rows(clean_from_table(spark, table))
    # A stop between deleting a bucket and putting its new copy in place.
    bucket = next(d for d in os.listdir(table) if d.startswith(BUCKET_COL))
    shutil.rmtree(f"{table}/{bucket}")
    upsert_latest(spark, table, feed, staging, n_buckets=4)
    assert _rows(clean_from_table(spark, table)) == whole


def test_batches_without_rows(spark, data_root, tmp_path):
    feed = read_launches(spark, os.path.join(data_root, "sf0.001"))
    upsert_latest(spark, f"{tmp_path}/table", feed.limit(0), f"{tmp_path}/s0", n_buckets=4)
    upsert_latest(spark, f"{tmp_path}/table", feed, f"{tmp_path}/s1", n_buckets=4)
    rows = _rows(clean_from_table(spark, f"{tmp_path}/table"))
    upsert_latest(spark, f"{tmp_path}/table", feed.limit(0), f"{tmp_path}/s2", n_buckets=4)
    assert rows and _rows(clean_from_table(spark, f"{tmp_path}/table")) == rows


def test_an_unreadable_table_is_not_taken_for_a_new_one(spark, data_root, tmp_path):
    feed = read_launches(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        upsert_latest(spark, "nowhere://table", feed, f"{tmp_path}/staging")


def test_quantiles_keep_the_null_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0), (None, 9.0)], "g string, x double")
    for method in ("percentile", "ranks"):
        got = {r["g"]: r["m"] for r in exact_quantiles(df, "x", [0.5], ["m"], by=["g"], method=method).collect()}
        assert got == {"a": 2.0, None: 7.0}


def test_every_tag_has_a_column_of_its_own(spark):
    tags = ["Co op", "Co-op", "Co-op 2", "PvP"]
    row = tag_multi_hot_table(spark.createDataFrame([(1, ["Co-op", "PvP"]), (2, tags[:3])], "game_id int, tags array<string>"))
    names = dict(multi_hot_columns(tags))
    assert len(set(names.values())) == 4 and names["Co-op 2"] == "tag_co_op_2"
    assert {tag for tag in tags if row.where("game_id = 1").first()[names[tag]]} == {"Co-op", "PvP"}
    many = [f"tag {i}" for i in range(2997)] + tags[:3]
    assert len({name for _, name in multi_hot_columns(many)}) == 3000


def test_ratios_and_white_space(spark):
    row = spark.range(1).select(ratio_or_inf(F.lit(0.0), F.lit(0.0)), parse_tag_list(F.lit("\tPvP | Co-op "))).first()
    assert row[0] == math.inf and row[1] == ["PvP", "Co-op"]
