"""Idempotent per-batch writes for ``foreachBatch`` sinks.

Each micro-batch writes into its own ``batch_id=<n>`` folder, replacing it, so
a batch replayed after a restart overwrites its earlier attempt instead of
adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.sources.files import exists


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All Parquet data under ``root`` (empty with ``schema`` when nothing was written yet)."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this job wrote earlier in the same batch (any file system)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)
