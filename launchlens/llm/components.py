"""Connected components of a table of links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.llm.tables import written


def _mark(edges: DataFrame):
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``.  Every round hangs the neighbours of a node on the
    smallest of them, first those above the node, then those below, until nothing moves; long
    chains shorten geometrically.  Each round is written, so lost executors cost one round.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    before, now = None, _mark(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = (small.select("a", F.col("m").alias("b"))
                 .unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))))
        edges = written(small.where("a <> b").distinct(), "links")
        before, now = now, _mark(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
