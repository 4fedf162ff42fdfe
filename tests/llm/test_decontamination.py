"""Benchmark passages in documents, against a search of every window at every place."""

from __future__ import annotations

import random
import re

from launchlens.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items, window=10):
    """Every window of every item, compared at every place of the document."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item_text in items:
        item = words_of(item_text)
        size = min(window, len(item))
        for a in range(len(item) - size + 1 if item else 0):
            for b in range(len(words) - size + 1):
                if words[b:b + size] == item[a:a + size]:
                    hit.update(range(b, b + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def made_up_rows():
    rng = random.Random(5)
    pool = ["a", "b", "Cé", "d9", "日本", "x"]
    say = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    items = [(i, say(rng.choice([1, 4, 9, 10, 11, 25, 60]) if i else 12)) for i in range(12)]
    items += [(12, items[3][1]), (13, None), (14, ""), (15, "...")]
    texts = [None, "", "!?", "word", "Ça " * 400]
    for _ in range(60):
        passage = rng.choice(items)[1] or ""
        words = passage.split()
        cut = rng.randrange(len(words) + 1) if words else 0
        texts.append(", ".join([say(rng.randrange(30)), " ".join(words[cut // 3:]).upper(), say(rng.randrange(9))]))
    return list(enumerate(texts)), items


def check(spark, documents, items, **options):
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in documents], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = find_passages(docs, bench, **options).collect()
    assert sorted(r["document"]["doc_id"] for r in rows) == [i for i, _ in documents]
    for r in rows:
        doc_id, text = r["document"]["doc_id"], r["document"]["text"]
        assert text == documents[doc_id][1] and r["document"]["n_hit"] == doc_id % 3
        assert (r["n_words"], r["n_hit"], r["items"]) == searched(text, items), (text, items)


def test_every_window_is_found(spark):
    documents, items = made_up_rows()
    check(spark, documents, items)


def test_large_benchmark_in_blocks(spark):
    documents, items = made_up_rows()
    check(spark, documents, items, block_bytes=400)


def test_empty_tables(spark):
    check(spark, [(0, "a b")], [])
    check(spark, [], [(0, "a b")])
