"""Streaming latest-revision table with quarantine, daily counts and cohort threshold.

The feed is read as a stream, and every micro-batch is merged into a written
latest-revision table keyed by game_id and partitioned by a hash bucket of
game_id (see ``launchlens.operators.merge``): the newest revision per game
over the table and the batch wins, so copies and late old revisions change
nothing while a late newer revision replaces the stored one.  Only the
buckets a batch touches are read and rewritten.

Two small per-bucket tables are rebuilt from the merged rows of the touched
buckets in the same batch:

* daily counts: current clean games and paid games per release day;
* score counts: current clean games per two-decimal score, from which the
  exact 90th-percentile threshold is taken after every batch.

Everything a batch writes is a function of the latest-revision table and the
batch, so a batch replayed after a restart (the source offsets live in the
checkpoint) writes the same result again: no loss and no double counting.
No Python runs on executors, and no state store grows with the number of games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlens.functions.dates import strict_iso_date
from launchlens.operators.merge import BUCKET_COL, upsert_latest
from launchlens.operators.score import composite_score
from launchlens.operators.validate import build_clean_from_latest
from launchlens.sources.feeds import LAUNCH_TABLE, RAW_LAUNCH_SCHEMA, table_path
from launchlens.sources.files import is_folder
from launchlens.streaming.tables import read_batches, remove_own_folder

TABLE_SCHEMA = T.StructType(RAW_LAUNCH_SCHEMA.fields + [T.StructField("reason", T.StringType()),
                                                         T.StructField(BUCKET_COL, T.IntegerType())])
DAILY_SCHEMA = T.StructType([T.StructField("release_date", T.DateType()),
                             T.StructField("n_games", T.LongType()),
                             T.StructField("n_paid", T.LongType()),
                             T.StructField(BUCKET_COL, T.IntegerType())])
SCORE_COUNT_SCHEMA = T.StructType([T.StructField("score", T.DoubleType()),
                                   T.StructField("n", T.LongType()),
                                   T.StructField(BUCKET_COL, T.IntegerType())])
THRESHOLD_SCHEMA = T.StructType([T.StructField("threshold", T.DoubleType()),
                                 T.StructField("n_scored", T.LongType()),
                                 T.StructField("batch_id", T.LongType())])


def read_feed_stream(spark: SparkSession, source_dir: str, file_glob: str = f"{LAUNCH_TABLE}.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The launch feed as a stream of Parquet files matching ``file_glob`` in ``source_dir``."""
    reader = spark.readStream.schema(RAW_LAUNCH_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def read_launch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The launch feed of a data folder as a stream, whether it is one file or a folder of part files."""
    feed = table_path(data_dir, LAUNCH_TABLE)
    if is_folder(spark, feed):
        return read_feed_stream(spark, feed, "*")
    return read_feed_stream(spark, data_dir)


def bucket_daily_counts(merged: DataFrame) -> DataFrame:
    """Clean games and paid games per (bucket, release day) of latest-revision rows.

    Invalid rows still produce a (bucket, NULL day) row with zero counts, so
    every bucket present in ``merged`` is rewritten, even one left with no
    clean game.
    """
    valid = F.col("reason").isNull()
    day = F.when(valid, strict_iso_date("release_date"))
    return (merged.groupBy(BUCKET_COL, day.alias("release_date"))
            .agg(F.count(F.when(valid, 1)).alias("n_games"),
                 F.count(F.when(valid & (F.col("price_usd") > 0), 1)).alias("n_paid"))
            .select("release_date", "n_games", "n_paid", BUCKET_COL))


def bucket_score_counts(merged: DataFrame) -> DataFrame:
    """Clean scored games per (bucket, score); a (bucket, NULL) row keeps every bucket present."""
    score = F.when(F.col("reason").isNull(), composite_score())
    return (merged.groupBy(BUCKET_COL, score.alias("score"))
            .agg(F.count(score).alias("n"))
            .select("score", "n", BUCKET_COL))


def _replace_buckets(df: DataFrame, root: str) -> None:
    """Overwrite the bucket partitions present in ``df``; other buckets stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COL).parquet(root))


def threshold_from_counts(counts: DataFrame, p: float) -> DataFrame:
    """Exact interpolated ``p`` quantile of scores given (score, n) rows, and the scored total."""
    per_score = (counts.where(F.col("score").isNotNull()).groupBy("score")
                 .agg(F.sum("n").alias("n")).where(F.col("n") > 0))
    return per_score.agg(F.percentile("score", p, F.col("n")).alias("threshold"),
                         F.sum("n").cast("long").alias("n_scored"))


class LatestStreamJob:
    """Runs the streaming latest-revision job with all its written tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, top_quantile: float = 0.9, n_buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.top_quantile = top_quantile
        self.n_buckets = n_buckets

    @property
    def table_root(self) -> str:
        return f"{self.root}/latest_table"

    @property
    def staging_root(self) -> str:
        return f"{self.root}/staging"

    @property
    def daily_root(self) -> str:
        return f"{self.root}/daily_counts"

    @property
    def score_root(self) -> str:
        return f"{self.root}/score_counts"

    @property
    def threshold_root(self) -> str:
        return f"{self.root}/thresholds"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{self.staging_root}/batch_id={batch_id}"
        # The merged rows of the touched buckets stay in staging until the counts are rebuilt.
        upsert_latest(spark, self.table_root, batch, staging, n_buckets=self.n_buckets)
        merged = spark.read.schema(TABLE_SCHEMA).parquet(staging)
        _replace_buckets(bucket_daily_counts(merged), self.daily_root)
        _replace_buckets(bucket_score_counts(merged), self.score_root)
        counts = spark.read.schema(SCORE_COUNT_SCHEMA).parquet(self.score_root)
        (threshold_from_counts(counts, self.top_quantile)
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{self.threshold_root}/batch_id={batch_id}"))
        remove_own_folder(spark, staging)

    def start(self, feed: DataFrame, trigger_once: bool = True):
        """Start the stream; with ``trigger_once`` it processes what is available and stops."""
        writer = (feed.writeStream.option("checkpointLocation", self.checkpoint)
                  .foreachBatch(self.process_batch))
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self, feed: DataFrame) -> None:
        """Process every row available now, then stop."""
        q = self.start(feed, trigger_once=True)
        q.awaitTermination()
        if q.exception():
            raise q.exception()

    # ---- tables read back ------------------------------------------------------------------
    def current(self) -> DataFrame:
        """Newest revision of each game seen so far (valid or not), with its reject reason."""
        return read_batches(self.spark, self.table_root, TABLE_SCHEMA)

    def clean(self) -> DataFrame:
        """The clean launch table as maintained by the stream."""
        return build_clean_from_latest(self.current().drop(BUCKET_COL))

    def quarantine(self) -> DataFrame:
        return self.current().where(F.col("reason").isNotNull()).select(
            *[f.name for f in RAW_LAUNCH_SCHEMA.fields], "reason")

    def daily_counts(self) -> DataFrame:
        per_bucket = read_batches(self.spark, self.daily_root, DAILY_SCHEMA)
        return (per_bucket.where(F.col("release_date").isNotNull()).groupBy("release_date")
                .agg(F.sum("n_games").cast("long").alias("n_games"),
                     F.sum("n_paid").cast("long").alias("n_paid"))
                .where(F.col("n_games") > 0))

    def thresholds(self) -> DataFrame:
        return read_batches(self.spark, self.threshold_root, THRESHOLD_SCHEMA)

    def cohort_flags(self) -> DataFrame:
        """Current top-cohort flag of every scored clean game under the newest threshold."""
        thr = (self.thresholds().orderBy(F.col("batch_id").desc()).limit(1)
               .select("threshold"))
        scored = self.clean().select("game_id", composite_score().alias("score")).where(
            F.col("score").isNotNull())
        return (scored.crossJoin(F.broadcast(thr))
                .select("game_id", "score", "threshold", (F.col("score") >= F.col("threshold")).alias("is_top10")))
