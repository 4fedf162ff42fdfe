"""Shuffle a corpus into shards so that each document's place can be computed.

Documents are numbered in order of their id.  A keyed Feistel network permutes the
numbers; numbers that leave the range walk on through the network until they are
back inside.  The place of a document is then plain arithmetic on its permuted
number, for any row, on any machine, and can be undone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.llm.tables import written
from launchlens.llm.tokens import mix

_IN_PARTITION = (1 << 33) - 1


class Shuffle:
    """A permutation of the numbers 0 to ``size`` - 1, fixed by ``seed``."""

    def __init__(self, size: int, seed: int = 0, rounds: int = 6):
        self.size = size
        self.half = np.uint64(max((max(size - 1, 1).bit_length() + 1) // 2, 1))
        self.mask = (np.uint64(1) << self.half) - np.uint64(1)
        with np.errstate(over="ignore"):
            self.keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(seed % (1 << 64)) * np.uint64(rounds + 1))

    def _round(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        return mix(half ^ key) & self.mask

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys:
            left, right = right, left ^ self._round(right, key)
        return (left << self.half) | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ self._round(left, key), left
        return (left << self.half) | right

    def _walk(self, numbers, step) -> np.ndarray:
        x = step(np.asarray(numbers, dtype=np.uint64))
        while (outside := np.flatnonzero(x >= self.size)).size:
            x[outside] = step(x[outside])
        return x.astype(np.int64)

    def place(self, numbers) -> np.ndarray:
        """Permuted place of each number."""
        return self._walk(numbers, self._forward)

    def number(self, places) -> np.ndarray:
        """The number that was put at each place."""
        return self._walk(places, self._backward)


def with_row_number(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 in the given order, without bringing them into one task.

    The rows are range-partitioned, sorted and written once with their place in their
    partition; the partitions' sizes, one number each, then give the offsets.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = written(
        rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumns({"_part": F.spark_partition_id(),
                      "_at": F.monotonically_increasing_id().bitwiseAND(_IN_PARTITION)}), "row-numbers")
    before, offsets = 0, []
    for part, n in sorted(numbered.groupBy("_part").count().collect()):
        offsets.append((part, before))
        before += n
    offsets = rows.sparkSession.createDataFrame(offsets, "_part int, _before long")  # a row per partition
    return (numbered.join(F.broadcast(offsets), "_part")
            .select(*rows.columns, (F.col("_at") + F.col("_before")).alias(name)))


def assign_shards(documents: DataFrame, shards: int, *, doc_id: str = "doc_id", text: str = "text",
                  seed: int = 0) -> DataFrame:
    """Deal documents into shards whose row counts differ by one at most.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``row_number``, ``shard``
    and ``slot`` (0 upwards without gaps in each shard).  The same documents and seed give the same
    places however they are partitioned.  Null texts count as empty; null ids come first; rows with
    equal ids are ordered by checksum and size, and fully equal rows are interchangeable.
    """
    body = F.coalesce(documents[text], F.lit(""))
    rows = documents.select(documents[doc_id].alias("doc_id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                            F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"))
    rows = with_row_number(rows, ["doc_id", "text_crc32", "size"])
    shuffle = Shuffle(rows.count(), seed)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(shuffle.place(numbers))

    return (rows.withColumn("_place", place("row_number"))
            .select("doc_id", "size", "text_crc32", "row_number",
                    (F.col("_place") % shards).cast("int").alias("shard"),
                    F.expr(f"_place div {int(shards)}").alias("slot")))


def write_shards(documents: DataFrame, path: str, shards: int, *, doc_id: str = "doc_id", text: str = "text",
                 seed: int = 0) -> None:
    """Write documents with unique ids as Parquet folders ``shard=N``, in slot order."""
    places = assign_shards(documents, shards, doc_id=doc_id, text=text, seed=seed)
    places = places.select(F.col("doc_id").alias("_id"), "shard", "slot")
    (documents.join(places, documents[doc_id].eqNullSafe(F.col("_id"))).drop("_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
