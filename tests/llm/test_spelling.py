"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from launchlens.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words):
    n = {w: c for w, c in Counter(w for w in words if w).items() if c >= 3 and len(w) >= 5}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("letters_per_branch", [300_000, 60])
def test_variants_equal_all_pairs(spark, letters_per_branch):
    rng = random.Random(4)
    words = [None, "", "four", "🙂" * 5, "🙂" * 6] * 3
    for _ in range(60):  # chains of misspellings of made-up words, each rarer than the last
        word, n = "".join(rng.choice("abcdeéß") for _ in range(rng.randrange(5, 12))), rng.choice([3, 10, 40, 100])
        while n >= 2:
            words += [word] * n
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "x", word[k] + "y", "a"]) + word[k + 1:]
            n = n * rng.randrange(2, 9) // 10
    words += ["a" * 5000] * 3 + ["a" * 4999 + "b"] * 9 + ["abcde", "bacde", "abcd", "abcdf"] * 4
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    got = {tuple(r) for r in spelling_variants(rows, letters_per_branch=letters_per_branch).collect()}
    want = expected(words)
    assert got == want and sum(w[1] is not None for w in want) > 30


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("rare word",)], "word string")).collect() == []


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Ça-va 3x, ÿ!",), (None,)], "t string")
    found = texts.select(F.filter(letter_runs(F.col("t")), lambda w: w != "").alias("w")).collect()
    assert [r["w"] for r in found] == [["Ça", "va", "x", "ÿ"], None]
