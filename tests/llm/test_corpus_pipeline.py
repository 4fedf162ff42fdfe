"""The corpus pipeline on a small made-up corpus: what leaves, what stays, and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with toxic ones, copies, near copies and benchmark passages among them."""
    rng = random.Random(8)
    text = lambda n: " ".join(f"{rng.randrange(3000)}word" for _ in range(n))
    rows = {k: text(80) for k in range(200)}
    toxic = set(range(0, 60, 2))
    for k in toxic:
        rows[k] = f"{text(30)} {' '.join(f'vile{rng.randrange(9)}' for _ in range(20))} {text(30)}"
    passage = text(25)
    rows[101] = rows[100].replace(" ", "  ")
    rows[103] = rows[102] + " tail"
    rows[105] = f"{text(40)} {passage} {text(40)}"
    rows[106], rows[107] = None, ""
    path = str(tmp_path_factory.mktemp("corpus"))
    save = lambda frame, name: frame.write.parquet(f"{path}/{name}.parquet")
    documents = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    save(documents.withColumns({"score": F.lit("an extra column"), "pieces": F.lit("a clashing name")}), "documents")
    save(spark.createDataFrame([(k, int(k in toxic)) for k in rows], "doc_id long, toxic int"), "labels")
    save(spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string"), "benchmark")
    return path


def test_each_stage_takes_effect(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "score", "pieces", "lossless"]
    rows = {r["doc_id"]: r for r in found.collect()}
    # 107 is empty like 106, so it is a copy of it.
    assert set(range(200)) - set(rows) == {*range(0, 60, 2), 101, 103, 105, 107}
    assert all(r["lossless"] for r in rows.values() if r["doc_id"] != 106)
    assert rows[100]["pieces"] and not rows[106]["pieces"]
