"""The shuffle's permutation and the places of documents."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from launchlens.llm.sharding import Shuffle, assign_shards, write_shards


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 5000), st.integers(0, 1 << 70))
def test_shuffle_is_a_permutation_with_an_inverse(size, seed):
    places = Shuffle(size, seed).place(range(size))
    assert sorted(places) == list(range(size))
    assert (Shuffle(size, seed).number(places) == np.arange(size)).all()


def test_shuffle_spreads_and_depends_on_the_seed():
    places = Shuffle(10_000, 1).place(range(10_000))
    assert abs(np.corrcoef(places, np.arange(10_000))[0, 1]) < 0.05
    assert (places != Shuffle(10_000, 2).place(range(10_000))).mean() > 0.99


def test_places_are_whole_and_reproducible(spark):
    texts = [None, "", "é", "x" * 100_000, "same", "same"] + [f"t{i}" for i in range(97)]
    docs = spark.createDataFrame([(i * 7 % 103, t, -1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard int")
    rows = assign_shards(docs.repartition(5), 8).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, assign_shards(docs.coalesce(1), 8).collect()))
    slots, by_id = defaultdict(list), {i * 7 % 103: (t or "").encode() for i, t in enumerate(texts)}
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        text = by_id.pop(r["doc_id"])
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    assert not by_id and len(slots) == 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_odd_rows_and_files(spark, tmp_path):
    schema = "doc_id long, text string"
    assert assign_shards(spark.createDataFrame([], schema), 3).collect() == []
    twice = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], schema)
    assert sorted((r["shard"], r["slot"]) for r in assign_shards(twice, 2).collect()) == [(0, 0), (0, 1), (1, 0)]
    docs = spark.createDataFrame([(i, str(i)) for i in range(20)], schema)
    write_shards(docs, f"{tmp_path}/out", 4)
    back = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted(r["doc_id"] for r in back) == list(range(20)) and {r["shard"] for r in back} == {0, 1, 2, 3}
