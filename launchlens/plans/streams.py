"""Streaming jobs over the launch feed, run until the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.sources.feeds import LAUNCH_TABLE, table_path
from launchlens.sources.files import fingerprint, oldest_file
from launchlens.sources.store import durable_dir
from launchlens.streaming.hourly import HourlyIngestJob
from launchlens.streaming.latest import LatestStreamJob, read_launch_stream


_RUNS: dict = {}


def stream_root(spark: SparkSession, data_dir: str, label: str) -> str:
    """Folder of a stream's tables and progress, the same in every session while the feed only grows.

    Files of a feed don't change once they have arrived; one whose first file was replaced is a new feed.
    """
    feed = table_path(data_dir, LAUNCH_TABLE)
    return durable_dir(spark, label, feed, oldest_file(spark, feed))


def run_latest_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> LatestStreamJob:
    """Run the latest-revision stream over the feed in ``data_dir``; returns the job.

    Without an explicit ``root`` the run is shared by every stream table and session: the clean
    table, daily counts and cohort flags all read the tables one run wrote.  A later session goes on
    from the saved progress and reads only files that have arrived since.
    """
    if root is not None:
        job = LatestStreamJob(spark, root)
        job.run_available(read_launch_stream(spark, data_dir))
        return job
    stamp = fingerprint(spark, table_path(data_dir, LAUNCH_TABLE))
    key = (id(spark), spark.sparkContext.applicationId, data_dir, stamp)
    job = _RUNS.get(key)
    if job is None:
        job = run_latest_stream(spark, data_dir, stream_root(spark, data_dir, "launch-stream"))
        _RUNS[key] = job
    return job


def launch_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean latest revisions maintained by the stream (invalid latest ones in quarantine)."""
    job = run_latest_stream(spark, data_dir)
    return job.clean().select("game_id", "ingested_at", "release_date", "price_usd", "reviews_24h",
                              "positive_ratio", "refund_rate")


def stream_daily_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current clean games and paid games per release day, maintained as the stream arrives."""
    return run_latest_stream(spark, data_dir).daily_counts()


def stream_cohort_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-cohort flag of every scored clean game under the threshold after the last batch."""
    return run_latest_stream(spark, data_dir).cohort_flags()


def stream_ingest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct games per hour of arrival over the feed read as a stream."""
    job = HourlyIngestJob(spark, stream_root(spark, data_dir, "ingest-hourly"))
    job.run_available(read_launch_stream(spark, data_dir))
    return job.hourly()
