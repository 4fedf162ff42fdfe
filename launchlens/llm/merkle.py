"""Merkle manifest of a table: one digest for all rows, and for each row the proof that it belongs.

Rows are leaves.  Every ``FANOUT`` consecutive nodes of a group have a parent, and so on up to
the group's subroot; the subroots in turn lead to one root.  A level is built by a pivot:
conditional aggregates spread the children of each parent into one column per slot.  All slots
joined and hashed are the parent's digest; all slots but a child's own are that child's siblings.
So each level costs one aggregation over an eighth of the rows of the level below, and a group
may be larger than any task.

A digest is the lower-case hexadecimal SHA-256 of its inputs, joined; digests go in as such text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.llm.tables import counted, written
from launchlens.operators.numbering import with_group_position

FANOUT = 8
_SLOTS = [f"slot{k}" for k in range(FANOUT)]
_STEPS = "array<struct<left:string,right:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as ``-`` if null, else as its length in UTF-8 bytes, ``:`` and itself."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, steps: Column) -> Column:
    """The root that a digest leads to when it is hashed with its siblings, level by level."""
    return F.aggregate(steps, digest, lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def _siblings(k: int) -> Column:
    """Digests left and right of slot ``k``; empty slots vanish."""
    side = lambda names: F.concat_ws("", F.lit(""), *[F.col(name)["digest"] for name in names])
    return F.struct(side(_SLOTS[:k]).alias("left"), side(_SLOTS[k + 1:]).alias("right"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents above ``nodes`` (tree, place, width, digest, row), and the trees' roots.

    ``width`` is the number of nodes that a tree has on a level, ``below`` that of the level under it.
    A tree that starts with one node has that node as its root.
    """
    levels = []
    while not levels or levels[-1].where("width > 1").limit(1).count():
        if levels:
            nodes = levels[-1].where("width > 1").select("tree", "place", "width", "digest", F.lit(None).alias("row"))
        slot = F.pmod("place", F.lit(FANOUT))
        child = F.struct("digest", "row")
        level = nodes.groupBy("tree", F.col("width").alias("below"), F.expr(f"place div {FANOUT}").alias("place")).agg(
            *[F.first(F.when(slot == k, child), ignorenulls=True).alias(name) for k, name in enumerate(_SLOTS)])
        joined = F.concat_ws("", *[F.col(name)["digest"] for name in _SLOTS])
        levels.append(written(level.withColumns({
            "width": F.ceil(F.col("below") / FANOUT).cast("long"),
            "digest": F.when(F.col("below") == 1, F.col("slot0.digest")).otherwise(F.sha2(joined, 256))}), "merkle-level"))
    roots = [level.where("width = 1").select("tree", F.col("digest").alias("root")) for level in levels]
    for more in roots[1:]:
        roots[0] = roots[0].unionByName(more)
    return levels, roots[0]


def _descend(levels: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Each leaf's ``row`` with its ``tree`` and ``steps``, the siblings on its way up; ``outer`` has those above roots."""
    above = None
    for level in reversed(levels):
        known = level.where("width = 1").select("tree", "place").join(outer, "tree")
        known = known.unionByName(above.select("tree", "place", "steps")) if above is not None else known
        children = F.array(*[F.when(F.col(name).isNotNull(), F.struct(
            (F.col("place") * FANOUT + k).alias("place"), F.col(name)["row"].alias("row"), _siblings(k).alias("step")))
            for k, name in enumerate(_SLOTS)])
        above = (level.join(known, ["tree", "place"]).select("tree", "below", "steps", F.explode(F.array_compact(children)).alias("c"))
                 .select("tree", "c.place", "c.row", F.when(F.col("below") == 1, F.col("steps"))
                         .otherwise(F.concat(F.array("c.step"), "steps")).alias("steps")))
    return above


def merkle_manifest(rows: DataFrame, *, key: str, by: str, digest: str = "leaf") -> DataFrame:
    """Root and proof of every row of a table that holds each row's ``digest``.

    Leaves of a ``by`` group ascend by ``key``, groups ascend by ``by``.  Returns for each row ``row`` (a
    struct of its columns), ``subroot``, ``root`` and ``steps``: per level the siblings ``left`` and
    ``right`` of its node, joined.  ``folded`` leads a digest over these steps to the root.

    Null keys come first among the leaves, rows with one key ascend by digest, and the null group
    comes first among the groups.  A null digest is refused.  Pass narrow rows: their columns
    travel along, the texts behind the digests need not.  An empty table has no root and no rows.
    """
    spark = rows.sparkSession
    leaves = rows.select(F.col(by).alias("group"), F.col(key).alias("key"),
                         F.coalesce(F.col(digest), F.raise_error(F.lit("a row without a digest"))).alias("digest"),
                         F.struct(*[rows[c] for c in rows.columns]).alias("row"))
    leaves = written(with_group_position(leaves, ["group"], ["key", "digest"], "place", start="tree"), "merkle-leaves")
    trees = counted(written(leaves.groupBy("tree").agg(F.count("*").alias("width")), "trees"))
    levels, subroots = _climb(leaves.join(trees, "tree").select("tree", "place", "width", "digest", "row"))

    # Trees are numbered in the order of their groups, so their numbers order the subroots.
    subroots = written(subroots, "subroots")
    tops = with_group_position(subroots.withColumn("all", F.lit(0)), ["all"], ["tree"], "place")
    tops = tops.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(subroots.count()).cast("long").alias("width"),
                       F.col("root").alias("digest"), F.struct("tree", "root").alias("row"))
    top_levels, root = _climb(tops)
    none = spark.createDataFrame([(0, [])], f"tree long, steps {_STEPS}")
    tops = _descend(top_levels, none).join(root, "tree").select(
        F.col("row.tree").alias("tree"), F.col("row.root").alias("subroot"), "root", "steps")
    tops = written(tops, "merkle-tops")
    return _descend(levels, counted(tops.select("tree", "steps"))).join(counted(tops.drop("steps")), "tree").select(
        "row", "subroot", "root", "steps")


def verified_rows(documents: DataFrame, columns: Sequence[str], *, key: str = "doc_id", by: str = "lang",
                  received: str = "received") -> DataFrame:
    """Check rows as received against the manifest of the rows as they were.

    ``received`` is a struct column with the same ``columns``: the row as it came back from a copy of the
    table.  Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` (all siblings on the way up, joined and
    hashed), ``folded_root`` (where the received row leads) and ``verified``.

    Null values and values of any length have digests of their own, so a null and an empty text
    differ.  Repeated rows are leaves side by side.
    """
    rows = documents.select(
        F.col(key).alias("key"), F.col(by).alias("group"), row_digest([F.col(c) for c in columns]).alias("leaf"),
        row_digest([F.col(received)[c] for c in columns]).alias("received"))
    found = merkle_manifest(rows, key="key", by="group")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return found.select(
        F.col("row.key").alias(key), "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof"),
        folded(F.col("row.received"), F.col("steps")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
