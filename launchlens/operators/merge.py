"""Upsert of launch revisions into a written latest-revision table.

The table holds the newest revision of every game with its reject reason,
partitioned by a hash bucket of game_id.  A merge finds the buckets in which
the batch has a new game or a newer revision, keeps the newest revision per
game over both, and replaces just those buckets (dynamic partition overwrite),
so a small batch does not rewrite the whole table.  Ties on (game_id,
ingested_at) are exact copies, so merging the same batch again changes no
bucket and writes none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.operators.latest import latest_per_key
from launchlens.operators.validate import build_clean_from_latest, with_reject_reason
from launchlens.sources.files import exists

BUCKET_COL = "_bucket"


def changed_buckets(current: DataFrame, incoming: DataFrame, key: str, order_col: str) -> list[int]:
    """Buckets in which ``incoming`` has a key that ``current`` lacks, or a newer revision of one."""
    side = lambda rows, name: rows.groupBy(BUCKET_COL, key).agg(F.max(order_col).alias(name), F.count("*").alias(f"n_{name}"))
    both = side(incoming, "new").unionByName(side(current, "old"), allowMissingColumns=True).groupBy(BUCKET_COL, key).agg(
        *[F.max(c).alias(c) for c in ("new", "n_new", "old", "n_old")])
    newer = F.col("n_old").isNull() | F.coalesce(F.col("new") > F.col("old"), F.col("new").isNotNull())
    return [r[0] for r in both.where(F.col("n_new").isNotNull() & newer).select(BUCKET_COL).distinct().collect()]


def upsert_latest(spark: SparkSession, table_path: str, batch: DataFrame, staging_path: str,
                  key: str = "game_id", order_col: str = "ingested_at", n_buckets: int = 64) -> None:
    """Merge raw revisions ``batch`` into the latest-revision table at ``table_path``.

    ``staging_path`` belongs to this batch alone: the merged buckets are written
    there first because Spark cannot overwrite partitions it is reading.  If an
    earlier attempt was stopped while it replaced buckets, its complete staged
    copy is put in place again instead of merging with a table that may lack
    some of them.  A batch may be empty.
    """
    incoming = with_reject_reason(batch).withColumn(
        BUCKET_COL, F.pmod(F.xxhash64(F.col(key)), F.lit(n_buckets)).cast("int"))
    if not exists(spark, f"{staging_path}/_SUCCESS"):
        revisions = incoming
        if exists(spark, table_path):
            current = spark.read.schema(incoming.schema).parquet(table_path)
            touched = F.col(BUCKET_COL).isin(changed_buckets(current, incoming, key, order_col))
            revisions = current.where(touched).unionByName(incoming.where(touched))
        # One task holds all rows of a bucket: it picks the newest revisions and writes the bucket's only
        # file without a further shuffle.  Size n_buckets so a bucket stays near a gigabyte as the table grows.
        merged = latest_per_key(revisions.repartitionById(n_buckets, F.col(BUCKET_COL)), [BUCKET_COL, key], order_col)
        merged.write.mode("overwrite").partitionBy(BUCKET_COL).parquet(staging_path)
    (spark.read.schema(incoming.schema).parquet(staging_path).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET_COL).parquet(table_path))


def clean_from_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean launch rows of a latest-revision table."""
    return build_clean_from_latest(spark.read.parquet(table_path).drop(BUCKET_COL))
