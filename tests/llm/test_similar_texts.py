"""Groups of similar texts, against comparing every pair of documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from launchlens.llm.components import components
from launchlens.llm.similar_texts import _MEMBER, _packed, _unpacked, similar_groups


def shingles(text):
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def roots(nodes, links):
    root = {n: n for n in nodes}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("most_paired", [10, 1])
def test_no_link_is_lost(spark, most_paired):
    rng = random.Random(11)
    pool = [f"w{i}" for i in range(400)] + ["É", "日本"]
    common = "all rights reserved by the owner of this text as ever"
    texts = [None, "", " \n", "one", "One", "one two three four", "a b c d e", "a b c d e f g h", "a b c d e f g"]
    for _ in range(60):
        words = [rng.choice(pool) for _ in range(rng.choice([4, 7, 12, 30, 90, 300]))]
        for _ in range(rng.randrange(1, 5)):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(pool)
            copy = copy[:len(copy) - rng.randrange(len(copy) // 4 + 1)]
            texts.append(f"{common} {' '.join(copy)}" if rng.random() < 0.4 else " ".join(copy).upper())
            words = copy if rng.random() < 0.5 else words
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    want = roots(sets, links)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, a int").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, most_paired=most_paired).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(links) > 50


def test_many_versions_of_one_text(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(80):
        copy = list(words)
        copy[rng.randrange(200)] = f"x{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(rng.sample(words, 150)) for _ in range(30)] + texts[:40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in similar_groups(docs).collect()}
    assert got == {i: 0 if i < 80 or i >= 110 else i for i in range(150)}


def test_pairs_among_texts_of_common_phrases(spark):
    rng = random.Random(5)
    phrases = [" ".join(f"p{i}w{k}" for k in range(60)) for i in range(14)]
    texts = []
    for i in range(60):
        own = sorted(rng.sample(range(14), 7))
        for version in "ab":  # the same phrases with other words between them
            texts.append(" ".join(f"{phrases[p]} {version}{i}x{p}" for p in own))
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(120) for b in range(a) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in similar_groups(docs, most_paired=2).collect()}
    assert got == roots(range(120), links) and len(set(got.values())) > 40


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("length", [1, 40])
def test_components_of_chains_and_stars(spark, length):
    links = [(i, i + 1) for i in range(length)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (103, 100)]
    nodes = {n for link in links if link[0] != link[1] for n in link}
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: c for n, c in roots(nodes, [x for x in links if x[0] != x[1]]).items() if n != c}
    assert got == want


def test_packed_records_come_back_whole_and_small():
    records = np.zeros(5000, _MEMBER)
    records["key"] = np.random.default_rng(3).integers(-2 ** 63, 2 ** 63 - 1, 5000)
    records["size"], records["need"], records["band"] = 50 + np.arange(5000) % 90, 7, 6
    packed = _packed(records)
    assert (_unpacked(packed, _MEMBER) == records).all() and len(packed) < 0.6 * records.nbytes
