"""Merkle manifests against hashing the tree in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from launchlens.llm.merkle import folded, merkle_manifest, row_digest, verified_rows


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(digests):
    """Levels of a tree of eight children a node, from the leaves up."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, i):
    for level in levels[:-1]:
        first = i // 8 * 8
        yield "".join(level[first:i]), "".join(level[i + 1:first + 8])
        i //= 8


def expected(groups):
    """Subroot, root and steps for each leaf of groups given in order."""
    trees = [climb(g) for g in groups]
    top = climb([t[-1][0] for t in trees])
    return {leaf: (t[-1][0], top[-1][0], [*siblings(t, i), *siblings(top, g)])
            for g, t in enumerate(trees) for i, leaf in enumerate(t[0])}


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [70, 1, 8, 65, 2, 3, 1, 9, 4, 5]])
def test_proofs_equal_a_plain_tree(spark, sizes):
    groups = [[h(f"{g}/{i}") for i in range(n)] for g, n in enumerate(sizes)]
    rows = [(i, None if g == 0 else f"g{g}", leaf, {"any": "column"}) for g, own in enumerate(groups) for i, leaf in enumerate(own)]
    table = spark.createDataFrame(rows[::-1], "key long, lang string, leaf string, steps map<string,string>").repartition(5)
    found = merkle_manifest(table, key="key", by="lang").withColumn("led", folded(F.col("row.leaf"), F.col("steps")))
    got = {r["row"]["leaf"]: r for r in found.collect()}
    want = expected(groups)
    assert {k: (r["subroot"], r["root"], [tuple(s) for s in r["steps"]]) for k, r in got.items()} == want
    assert all(r["led"] == r["root"] for r in got.values()) and len(got) == sum(sizes)


def test_rows_that_changed_are_found(spark):
    rows = [(1, None, "é"), (2, "a", None), (2, "a", None), (3, "a", ""), (None, "a", "x" * 100_000), (4, "b", "same")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    changed = F.when(F.col("text") == "", F.lit(None)).otherwise(F.upper("text"))
    found = verified_rows(table.withColumn("received", F.struct("doc_id", "lang", changed.alias("text"))), table.columns)
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in found.collect()) == [
        (0, False), (1, False), (2, True), (2, True), (3, False), (4, False)]


def test_row_digest_and_empty_table(spark):
    one = spark.range(1).select(row_digest([F.lit(12), F.lit(None).cast("string"), F.lit("é")]).alias("d")).first()["d"]
    assert one == h("2:12-2:é")
    assert merkle_manifest(spark.createDataFrame([], "k long, g string, leaf string"), key="k", by="g").collect() == []
