"""Rows and distinct games per hour of arrival, over the feed read as a stream.

Each micro-batch is reduced to (hour, game_id, rows) with a map-side
combined aggregation and written to its own batch folder; the hourly table
is the sum of rows and the distinct games over all batches.  No state store
and no watermark are involved, so a row arriving late is never dropped and
state does not grow with the number of hours kept open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from launchlens.streaming.tables import read_batches, write_batch

PAIR_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


class HourlyIngestJob:
    def __init__(self, spark: SparkSession, root: str, window: str = "1 hour"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.window = window

    @property
    def pairs_root(self) -> str:
        return f"{self.root}/hour_game_rows"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        pairs = (batch.groupBy(F.window("ingested_at", self.window).start.alias("hour_start"), "game_id")
                 .agg(F.count(F.lit(1)).alias("n_rows")))
        write_batch(pairs, self.pairs_root, batch_id)

    def run_available(self, feed: DataFrame) -> None:
        q = (feed.writeStream.option("checkpointLocation", self.checkpoint)
             .foreachBatch(self.process_batch).trigger(availableNow=True).start())
        q.awaitTermination()
        if q.exception():
            raise q.exception()

    def hourly(self) -> DataFrame:
        pairs = read_batches(self.spark, self.pairs_root, PAIR_SCHEMA)
        return pairs.groupBy("hour_start").agg(F.sum("n_rows").cast("long").alias("n_rows"),
                                               F.count_distinct("game_id").alias("n_games"))
