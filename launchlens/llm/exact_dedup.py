"""Exact duplicate texts by progressive refinement.

Texts of one length and one prefix hash form a group of suspects; only suspects
are hashed in full.  Most texts leave after the first, cheap comparison, and what
is grouped and joined are short keys: texts move between executors only if there
are more groups of suspects than one executor may hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.llm.tables import written
from launchlens.operators.joins import lookup_join


def normalised(text: Column) -> Column:
    """Each run of white space (space, tab, line ends, form feed) as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                     prefix_chars: int = 256, most_groups: int = 1_000_000) -> DataFrame:
    """Match each document with the one that stays of all documents with its normalised text.

    Returns one row per document row: ``document`` (a struct of all its columns), ``keep_id``
    (the smallest id among equal texts), ``group_size`` and ``kept``.

    Null and empty texts are equal.  Rows that repeat both id and text are kept or dropped
    together.  A null id stays only if no equal text has an id.  Very long texts are hashed whole.

    Up to ``most_groups`` groups are sent to all executors.  Beyond that, rows meet their group in a
    shuffle, which texts without suspects stay out of and very large groups are split for.
    """
    found = lambda rows, groups, label, key: lookup_join(
        rows, written(groups, label), key, max_broadcast_rows=most_groups, max_broadcast_bytes=64 << 20)
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"))
    rows = rows.withColumn("content", normalised(F.col("document")[text]))
    rows = rows.withColumns({"length": F.length("content"),
                             "prefix": F.xxhash64(F.substring("content", 1, prefix_chars))})
    suspects = (rows.groupBy("length", "prefix").count().where("count > 1")
                .select("length", "prefix", F.lit(True).alias("suspect")))
    rows = found(rows, suspects, "same-prefix", ["length", "prefix"])
    rows = rows.select("document", F.when(F.col("suspect"), F.unhex(F.sha2("content", 256))).alias("full_hash"))
    groups = (rows.where("full_hash IS NOT NULL").groupBy("full_hash")
              .agg(F.min(F.col("document")[doc_id]).alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    rows = found(rows, groups, "same-text", "full_hash")
    own_id = F.col("document")[doc_id]
    return rows.select(
        "document", F.when(F.col("group_size").isNull(), own_id).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (F.col("group_size").isNull() | own_id.eqNullSafe(F.col("keep_id"))).alias("kept"))
