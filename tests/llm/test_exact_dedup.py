"""Exact duplicates, against grouping by the whole normalised text."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from launchlens.llm.exact_dedup import exact_duplicates


@pytest.mark.parametrize("most_groups", [1000, 1])
def test_groups_equal_texts(spark, most_groups):
    long = "word " * 30_000
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\n\tb", "a b ", "b a", long, long + "x", long + "y",
             "\u00a0", "日本 語", "日本\r\n語", long.replace("word ", "word\f"), "a b"]
    rows = [(i, t, i * 2) for i, t in enumerate(texts)]
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub(r"[ \t\n\v\f\r]+", " ", t or "")].append(i)
    want = {i: (min(ids), len(ids), i == min(ids)) for ids in groups.values() for i in ids}
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id long").repartition(3)
    got = exact_duplicates(docs, prefix_chars=4, most_groups=most_groups).collect()
    assert {r["document"]["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == want
    assert all(r["document"]["keep_id"] == 2 * r["document"]["doc_id"] for r in got)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(docs).collect() == []
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    got = {(r["document"]["doc_id"], r["document"]["text"]): (r["keep_id"], r["kept"])
           for r in exact_duplicates(docs).collect()}
    assert got == {(None, "a"): (3, False), (3, "a"): (3, True), (None, "b"): (None, True)}
