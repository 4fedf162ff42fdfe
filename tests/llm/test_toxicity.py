"""Toxicity scores: passages against brute force, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from launchlens.llm import tokens
from launchlens.llm.toxicity import fit_toxicity, maximal_passages, score_toxicity


def best_runs(scores, first, last):
    """The run of largest sum, then the same to its left and right."""
    sums = [(sum(scores[a:b]), a - b, -a, b) for a in range(first, last) for b in range(a + 1, last + 1)]
    total, _, start, end = max(sums, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return best_runs(scores, first, -start) + [(-start, end - 1, total)] + best_runs(scores, end, last)


@pytest.mark.parametrize("seed", range(30))
def test_passages_are_the_best_runs(seed):
    rng = random.Random(seed)
    scores = [rng.uniform(-2, 1.5) for _ in range(rng.randrange(25))]
    total = np.concatenate([[0.0], np.cumsum(scores)])
    at = np.array([k for k, score in enumerate(scores) if score > 0], dtype=int)
    found = maximal_passages(at, total[at], total[at + 1])
    want = best_runs(scores, 0, len(scores))
    assert [run[:2] for run in found] == [run[:2] for run in want]
    assert [run[2] for run in found] == pytest.approx([run[2] for run in want])


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up texts for this test: toxic ones hold a passage of words from a list of their own."""
    rng = random.Random(3)
    plain, rude = [f"{c}word" for c in map(str, range(300))], [f"vile{k}" for k in range(12)]
    rows = []
    for k in range(600):
        words = rng.choices(plain, k=rng.randrange(20, 120))
        if k % 4 == 0:
            at = rng.randrange(len(words))
            words[at:at] = rng.choices(rude, k=8)
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_texts_are_told_apart(made_up):
    documents = made_up.select("doc_id", "text")
    model = fit_toxicity(documents, made_up.where("doc_id % 5 <> 0").select("doc_id", "toxic"))
    held_out = score_toxicity(documents, model).where("document.doc_id % 5 = 0").collect()
    right = [(r["score"] >= 0.5) == (r["document"]["doc_id"] % 4 == 0) for r in held_out]
    assert len(right) == 120 and sum(right) >= 114
    for r in held_out:
        if r["score"] >= 0.5:
            words = r["document"]["text"].split()
            assert any(words[k].startswith("vile") for p in r["passages"] for k in range(p["first_word"], p["last_word"] + 1))


def test_words_never_seen_do_not_speak_for_toxicity(made_up):
    model = fit_toxicity(made_up.select("doc_id", "text"), made_up.select("doc_id", "toxic"))
    passages = lambda text: [own for _, _, data, found in tokens.text_words(pa.array([text]), tokens.ALPHANUMERIC)
                             for own in model.passages(data, found)]
    assert passages("vile1 vile2") and not passages(" ".join(f"q{k}" for k in range(300_000)))


def test_odd_rows(spark, made_up):
    model = fit_toxicity(made_up.select("doc_id", "text"), made_up.select("doc_id", "toxic"))
    rows = [(1, None, 0.5), (1, "", 0.5), (None, " \n", None), (2, "vile1 vile2 vile3 vile4 vile5 vile6 " * 3, 0.1),
            (3, "1word 2word " * 50_000, 0.1)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = score_toxicity(odd, model).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    score = {r["document"]["doc_id"]: r["score"] for r in found}
    assert score[2] > 0.5 > max(score[1], score[None], score[3])
    assert score_toxicity(odd.limit(0), model).collect() == []


def test_no_labels(spark, made_up):
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(made_up.select("doc_id", "text"), none)
    scores = {r["score"] for r in score_toxicity(made_up, model).collect()}
    assert len(scores) == 1 and scores.pop() < 0.5
