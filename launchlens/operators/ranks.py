"""Distributed running counts over an ordered value, without one giant window.

A window ordered by value over a whole group (a metric, a score stratum)
puts the whole group into one task.  Instead each row gets an
order-preserving bucket from approximate quantile edges, the running count is
taken inside (group, bucket) windows, and the counts of all earlier buckets
of the group are added as a broadcast offset.  Edges are collected once to
the driver (a bounded list per group) so every branch of the plan sees the
same buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 64


def _bucket_edges(df: DataFrame, by: Sequence[str], bucket_on: str, n_buckets: int) -> DataFrame:
    """Per group: approximate quantile edges of ``bucket_on``, as a small literal table."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = (df.groupBy(*by) if by else df.groupBy())
    rows = edges.agg(F.percentile_approx(F.col(bucket_on).cast("double"), probs, 10_000)
                     .alias("_edges")).collect()
    schema = T.StructType([df.schema[c] for c in by] + [
        T.StructField("_edges", T.ArrayType(T.DoubleType()))])
    data = [tuple(r[c] for c in by) + ([float(e) for e in (r["_edges"] or [])],) for r in rows]
    return df.sparkSession.createDataFrame(data, schema)


def _null_safe_join(rows: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join with a broadcast table, where NULL groups match each other too."""
    small = small.select([F.col(c).alias(f"_on_{c}" if c in keys else c) for c in small.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_on_{c}")) for c in keys]
    return rows.join(F.broadcast(small), same, "left").drop(*[f"_on_{c}" for c in keys])


def with_running_count(df: DataFrame, by: Sequence[str], order_cols: Sequence[str],
                       count_col: str | None = None, bucket_on: str | None = None,
                       n_buckets: int = DEFAULT_BUCKETS, out: str = "cum_through") -> DataFrame:
    """Add ``out``: the sum of ``count_col`` (1 per row if None) over rows ordered
    by ``order_cols`` within ``by``, up to and including the row.

    ``bucket_on`` (default: the first order column) must be numeric and
    non-decreasing in the order.  Rows must be distinct in (by, order_cols).
    """
    by = list(by)
    bucket_on = bucket_on or order_cols[0]
    weight = F.col(count_col) if count_col else F.lit(1)
    edges = _bucket_edges(df, by, bucket_on, n_buckets)
    key = F.col(bucket_on).cast("double")
    joined = (_null_safe_join(df, edges, by) if by
              else df.crossJoin(F.broadcast(edges)))
    bucketed = joined.withColumn(
        "_bucket", F.size(F.filter(F.coalesce(F.col("_edges"), F.array().cast("array<double>")),
                                   lambda e: e < key))).drop("_edges")
    bucket_totals = (bucketed.groupBy(*by, "_bucket")
                     .agg(F.sum(weight).cast("long").alias("_bucket_total")))
    w_off = (Window.partitionBy(*by).orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (bucket_totals
               .withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(w_off), F.lit(0)))
               .drop("_bucket_total"))
    w_in = (Window.partitionBy(*by, "_bucket").orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0))
    return (bucketed.withColumn("_cum_in", F.sum(weight).over(w_in))
            .transform(lambda rows: _null_safe_join(rows, offsets, [*by, "_bucket"]))
            .withColumn(out, (F.col("_offset") + F.col("_cum_in")).cast("long"))
            .drop("_offset", "_cum_in", "_bucket"))
