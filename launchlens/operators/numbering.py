"""Positions of all rows in a sorted order, without bringing them into one task.

A window over a whole table, or over one large group of it, numbers rows in a
single task.  Here the rows are range-partitioned, sorted inside their
partitions and written once, each with its place in its partition; the number
of rows in each partition then gives the offsets.  Tasks follow the row count,
and a lost executor reads the written table again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.operators.joins import fits_broadcast
from launchlens.session import new_work_dir

# monotonically_increasing_id holds the partition above these bits, the row's place below.
_PLACE_BITS = 33


def with_position(rows: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Add ``name``: each row's place, from 0, when all rows are sorted by ``order`` (NULLs first).

    Rows equal in ``order`` get neighbouring places in no stated order.  An empty table stays empty.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "positions") + "/table"
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", _PLACE_BITS))
    before, offsets = 0, []
    for part, n in sorted(map(tuple, placed.groupBy("_part").count().collect())):  # one row per partition
        offsets.append((part, before - (part << _PLACE_BITS)))
        before += n
    offsets = spark.createDataFrame(offsets, "_part long, _shift long")
    return placed.join(F.broadcast(offsets), "_part").select(
        *rows.columns, (F.col("_at") + F.col("_shift")).alias(name))


def with_group_position(rows: DataFrame, by: Sequence[str], order: Sequence[str],
                        name: str = "position", start: str | None = None) -> DataFrame:
    """Add ``name``: each row's place, from 0, among the rows of its ``by`` group, sorted by ``order``.

    A group may be larger than any task.  NULL groups are groups like others.  ``start`` names a
    further column with the place of the group's first row among all rows, which tells groups apart.
    """
    placed = with_position(rows, [*by, *order], "_position")
    first = (placed.groupBy(*[F.col(c).alias(f"_by_{c}") for c in by])
             .agg(F.min("_position").alias("_first")))
    same = [F.col(c).eqNullSafe(F.col(f"_by_{c}")) for c in by]
    if fits_broadcast(first):  # then the rows stay where they are
        first = F.broadcast(first)
    extra = [F.col("_first").alias(start)] if start else []
    return placed.join(first, same).select(
        *rows.columns, (F.col("_position") - F.col("_first")).alias(name), *extra)
