"""Declared schemas and readers for the three input feeds.

Feeds are read with an explicit schema (no inference), so a drifting file
fails loudly instead of silently changing column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from launchlens.sources.csv import read_delivered_csv, unreadable_records
from launchlens.sources.files import exists

RAW_LAUNCH_SCHEMA = T.StructType([
    T.StructField("game_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("studio_id", T.LongType()),
    T.StructField("genre", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("is_f2p", T.BooleanType()),
    T.StructField("has_launch_discount", T.BooleanType()),
    T.StructField("launch_discount_pct", T.LongType()),
    T.StructField("tags", T.StringType()),
    T.StructField("wishlists", T.LongType()),
    T.StructField("has_demo", T.BooleanType()),
    T.StructField("demo_conversion_rate", T.DoubleType()),
    T.StructField("marketing_score", T.DoubleType()),
    T.StructField("reviews_24h", T.LongType()),
    T.StructField("positive_ratio", T.DoubleType()),
    T.StructField("peak_ccu_24h", T.LongType()),
    T.StructField("refund_rate", T.DoubleType()),
    T.StructField("median_playtime_24h", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# The clean table: release_date typed, tags as a list, everything else as stored.
CLEAN_LAUNCH_SCHEMA = T.StructType([
    T.StructField(f.name, T.DateType() if f.name == "release_date"
                  else T.ArrayType(T.StringType()) if f.name == "tags" else f.dataType)
    for f in RAW_LAUNCH_SCHEMA.fields
])

STUDIO_SCHEMA = T.StructType([
    T.StructField("studio_id", T.LongType()),
    T.StructField("studio_name", T.StringType()),
    T.StructField("prior_titles", T.LongType()),
    T.StructField("years_active", T.LongType()),
    T.StructField("avg_prior_rating", T.DoubleType()),
    T.StructField("is_established", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

TAG_CATALOG_SCHEMA = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("tag_group", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

LAUNCH_TABLE = "game_launches"
STUDIO_TABLE = "studios"
TAG_CATALOG_TABLE = "tag_catalog"


def table_path(data_dir: str, name: str) -> str:
    """Location of a feed table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet feed with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def launch_source(spark: SparkSession, data_dir: str) -> str:
    """Where the launch feed lies: ``game_launches.parquet``, or ``game_launches.csv`` if there is only that."""
    path, csv = table_path(data_dir, LAUNCH_TABLE), os.path.join(data_dir, f"{LAUNCH_TABLE}.csv")
    return csv if not exists(spark, path) and exists(spark, csv) else path


def read_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The launch feed, from Parquet or from a headered CSV file or folder."""
    path = launch_source(spark, data_dir)
    if path.endswith(".csv"):
        return read_delivered_csv(spark, path, RAW_LAUNCH_SCHEMA)
    return read_feed(spark, path, RAW_LAUNCH_SCHEMA)


def read_unreadable_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of a CSV launch feed that ``read_launches`` leaves out; a Parquet feed has none."""
    path = launch_source(spark, data_dir)
    if path.endswith(".csv"):
        return unreadable_records(spark, path, RAW_LAUNCH_SCHEMA)
    return spark.createDataFrame([], "record string, problems array<string>")


def read_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, STUDIO_TABLE), STUDIO_SCHEMA)


def read_tag_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, TAG_CATALOG_TABLE), TAG_CATALOG_SCHEMA)
