"""Revision handling for append-only feeds: latest revision, duplicates, changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """Keep, for each key, the row with the greatest ``order_col``.

    Rows of one key with equal ``order_col`` must be exact copies, so the
    pick is unique.  ``row_number() = 1`` lets Spark insert a partial
    window-group limit before the shuffle, so each map task forwards at
    most one row per key it saw.  Rows that are already dealt by some of the
    keys are sorted where they are.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_rev_rank", F.row_number().over(w))
              .where(F.col("_rev_rank") == 1).drop("_rev_rank"))


def duplicate_report(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Per key seen more than once: raw rows, versions, exact copies, first/last arrival.

    Whole rows are compared by grouping on every column (NULLs compare
    equal), which is a distributed, map-side-combined aggregation.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy(key)
            .agg(F.sum("_copies").cast("long").alias("n_rows"),
                 F.countDistinct(ts).alias("n_versions"),
                 F.count(F.lit(1)).alias("_n_distinct_rows"),
                 F.min(ts).alias(f"first_{ts}"),
                 F.max(ts).alias(f"last_{ts}"))
            .where(F.col("n_rows") > 1)
            .select(key, "n_rows", "n_versions",
                    (F.col("n_rows") - F.col("_n_distinct_rows")).alias("n_exact_copies"),
                    f"first_{ts}", f"last_{ts}"))


def first_and_latest(df: DataFrame, key: str, ts: str, cols: Sequence[str]) -> DataFrame:
    """For keys with two or more distinct ``ts``: the first and the latest revision.

    One aggregation per key using ``min_by`` / ``max_by`` over a struct of the
    wanted columns; copies and equal timestamps are identical rows.
    """
    payload = F.struct(*[F.col(c) for c in cols])
    agg = (df.groupBy(key)
           .agg(F.countDistinct(ts).alias("n_versions"),
                F.min(ts).alias("_first_ts"), F.max(ts).alias("_last_ts"),
                F.min_by(payload, F.col(ts)).alias("_first"),
                F.max_by(payload, F.col(ts)).alias("_last"))
           .where(F.col("n_versions") >= 2))
    return agg
