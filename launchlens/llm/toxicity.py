"""Score texts by their most toxic passages.

A word's log-odds between toxic and other labelled texts, with a Dirichlet prior that
follows the whole corpus, say how toxic the word is.  One linear scan over a text then
finds every maximal passage, that is, every run of words whose sum can't be raised by
making it longer or shorter.  How high such sums come about by chance is known from
extreme-value theory: among n words, K n exp(-lambda S) passages reach S.  What a
passage has beyond chance is its evidence, and a logistic curve turns the evidence of
a text into the probability of the label.

Inflected and compound words are many but begin alike, so each word counts under its
first bytes too, and the more telling of the two scores it.  Labels come from a bounded
sample, and only its words have keys of their own, which bounds the model for any corpus.
The prior counts every word of every text; words outside the sample share one count and
never speak for toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from launchlens.llm import tokens

STEM_BYTES = 4
FOLDS = 3
_PASSAGES = T.ArrayType(T.StructType([
    T.StructField("first_word", T.IntegerType()), T.StructField("last_word", T.IntegerType()),
    T.StructField("evidence", T.DoubleType())]))


def word_keys(data: np.ndarray, found: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which each word is counted: as a whole, and by its first bytes."""
    stem = np.zeros(len(found.starts), dtype=np.uint64)
    for k in range(STEM_BYTES):
        at = found.starts + k
        byte = tokens.lower_case(data[np.minimum(at, len(data) - 1)]).astype(np.uint64)
        stem = (stem << np.uint64(8)) | np.where(at < found.ends, byte, np.uint64(0))
    return found.hashes.view(np.int64), tokens.mix(stem + np.uint64(1)).view(np.int64)


def places_in(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key among the sorted known ones; ``len(known)`` if it is not there."""
    at = np.searchsorted(known, keys)
    there = at < len(known)
    there[there] = known[at[there]] == keys[there]
    return np.where(there, at, len(known))


def maximal_passages(positions: np.ndarray, before: np.ndarray, after: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs, given each word of positive score with the running sums around it.

    Runs are disjoint and in order: (first position, last position, sum).  Each kept run points
    to the nearest earlier one with a smaller sum before it, so every run is looked at a constant
    number of times on average.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, nearest lower run
    for position, low, high in zip(positions.tolist(), before.tolist(), after.tolist()):
        first = position
        while True:
            k = len(runs) - 1
            while k >= 0 and runs[k][2] >= low:
                k = runs[k][4]
            if k < 0 or runs[k][3] >= high:
                runs.append((first, position, low, high, k))
                break
            first, low = runs[k][0], runs[k][2]
            del runs[k:]
    return [(first, last, high - low) for first, last, low, high, _ in runs]


def word_scores(toxic: np.ndarray, other: np.ndarray, corpus: np.ndarray, prior_words: float,
                deviations: float, drift: float) -> np.ndarray:
    """Score per key: log-odds less their uncertainty where that is positive, else ``-drift``.

    The last place stands for all words outside the labelled texts, of which nothing is known.
    """
    prior = prior_words * (corpus + 0.01) / (corpus + 0.01).sum()
    a, b = toxic + prior, other + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    sure = odds - deviations * np.sqrt(1 / a + 1 / b)
    sure[-1] = 0.0
    return np.where(sure > 0, sure, -drift)


def decay_rate(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive lambda with mean exp(lambda score) = 1; the mean score must be negative."""
    weights, low, high = weights / weights.sum(), 0.0, 1.0
    mean = lambda rate: float((weights * np.exp(np.minimum(rate * scores, 600.0))).sum())
    if not (scores[weights > 0] > 0).any():
        return 1.0
    while mean(high) < 1:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


@dataclass
class ToxicityModel:
    """Word scores with the constants of their chance sums, and the curve from evidence to probability.

    ``keys`` are sorted; ``scores`` has one more place, for all other words.
    """

    keys: np.ndarray
    scores: np.ndarray
    rate: float
    log_k: float = 0.0
    intercept: float = 0.0
    slope: float = 1.0

    def passages(self, data: np.ndarray, found: tokens.Words) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Number of each text that has words of positive score, with its maximal passages."""
        value = np.maximum(*[self.scores[places_in(self.keys, keys)] for keys in word_keys(data, found)])
        total = np.concatenate([[0.0], np.cumsum(value)])
        at = np.flatnonzero(value > 0)
        row = np.searchsorted(found.offsets, at, side="right") - 1
        rows, begin = np.unique(row, return_index=True)
        for k, own in zip(rows.tolist(), np.split(at, begin[1:])):
            yield k, maximal_passages(own - found.offsets[k], total[own], total[own + 1])

    def evidence(self, score: float, n_words: int) -> float:
        return max(0.0, self.rate * score - self.log_k - np.log(n_words))

    def probability(self, evidence) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(np.asarray(evidence, dtype=float)))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of largest likelihood, held back a little from extremes."""
    design, weights = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        gain = design.T @ (y - p) - 0.1 * weights
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gain)
        weights += np.clip(step, -3, 3)
    return float(weights[0]), float(weights[1])


def _labelled_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words per key and part of the labelled texts, block by block."""
    for batch in batches:
        part = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last, data, found in tokens.text_words(batch.column(0), tokens.ALPHANUMERIC):
            of_word = np.repeat(part[first:last], np.diff(found.offsets))
            for keys in word_keys(data, found):
                for k in np.unique(of_word):
                    own, n = np.unique(keys[of_word == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), k, np.int32)), pa.array(own), pa.array(n)],
                                                     names=["part", "key", "n"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key that near copies of a text mostly share: its smallest hash of three words."""
    for batch in batches:
        key = np.zeros(batch.num_rows, np.int64)
        for first, _, _, found in tokens.text_words(batch.column(0), tokens.ALPHANUMERIC):
            grams = tokens.gram_hashes(found.hashes, 3)
            for k, (a, b) in enumerate(zip(found.offsets[:-1], found.offsets[1:] - 2)):
                if a < b:
                    key[first + k] = int(grams[a:b].min() >> np.uint64(1))
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(key)], names=["id", "label", "alike"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 label: str = "toxic", most_labelled: int = 20_000, prior_words: float = 2000.0,
                 deviations: float = 1.5, drift: float = 0.1) -> ToxicityModel:
    """Learn word scores and their calibration from labelled documents.

    At most ``most_labelled`` documents of either label are used, chosen by a hash of their id,
    and of near copies among them only one, which would else count as many witnesses.  Texts are scored for the calibration with words counted in the other folds only.  Null labels
    and ids are left out, as are null texts.  Without both labels the model gives every text the
    same low score.
    """
    known = labels.select(labels[doc_id].alias("id"), labels[label].cast("int").alias("label"))
    known = known.where("id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["id"])
    order = F.xxhash64("id")
    sample = known.where("label = 0").orderBy(order).limit(most_labelled).unionAll(
        known.where("label = 1").orderBy(order).limit(most_labelled))
    texts = documents.select(documents[doc_id].alias("id"), documents[text].alias("text"))
    id_type = known.schema["id"].dataType.simpleString()
    sample = (texts.join(F.broadcast(sample), "id").select("text", "id", "label")
              .mapInArrow(_alike, f"id {id_type}, label int, alike long")
              .groupBy("alike").agg(F.min_by(F.struct("id", "label"), order).alias("one"))
              .select("one.id", "one.label", (F.col("alike") % FOLDS).alias("fold")))
    sample = F.broadcast(documents.sparkSession.createDataFrame(sample.toArrow()))
    part = (2 * F.col("fold") + F.col("label")).cast("int")
    rows = (texts.join(sample, "id").select("text", part.alias("part"))
            .mapInArrow(_labelled_counts, "part int, key long, n long")
            .groupBy("part", "key").agg(F.sum("n").alias("n")).toArrow())
    known, place = np.unique(rows["key"].to_numpy(), return_inverse=True)
    by_part = np.zeros((2 * FOLDS, len(known) + 1))
    by_part[rows["part"].to_numpy(), place] = rows["n"].to_numpy()
    by_fold = by_part.reshape(FOLDS, 2, -1)
    total = by_fold.sum(axis=0)
    if not total[0].sum() or not total[1].sum():
        return ToxicityModel(known[:0], np.full(1, -drift), 1.0, 0.0, -4.0, 0.0)
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            for _, _, data, found in tokens.text_words(batch.column(0), tokens.ALPHANUMERIC):
                for keys in word_keys(data, found):
                    counts += np.bincount(places_in(shared.value, keys), minlength=len(counts))
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], names=["place", "n"])

    rows = (texts.select("text").mapInArrow(corpus_counts, "place long, n long")
            .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    corpus = np.zeros(len(known) + 1)
    corpus[rows["place"].to_numpy()] = rows["n"].to_numpy()

    def model(own: np.ndarray) -> ToxicityModel:
        scores = word_scores(own[1], own[0], corpus, prior_words, deviations, drift)
        telling = np.flatnonzero(scores > 0)
        return ToxicityModel(known[telling], np.append(scores[telling], -drift), decay_rate(scores, own[0] + 1e-9))

    final = model(total)
    others = documents.sparkSession.sparkContext.broadcast([model(total - by_fold[f]) for f in range(FOLDS)])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold = batch.column(1).to_pylist()
            best, size = [[] for _ in fold], np.zeros(len(fold), np.int64)
            for first, _, data, found in tokens.text_words(batch.column(0), tokens.ALPHANUMERIC):
                size[first:first + len(found.offsets) - 1] = np.diff(found.offsets)
                for f, one in enumerate(others.value):
                    for k, runs in one.passages(data, found):
                        if fold[first + k] == f:
                            best[first + k] = [one.rate * score for _, _, score in runs]
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(size), pa.array(best, pa.list_(pa.float64()))],
                                             names=["label", "n_words", "sums"])

    seen = (texts.join(sample, "id").select("text", F.col("fold").cast("int").alias("fold"), "label")
            .mapInArrow(sums, "label int, n_words long, sums array<double>").where("n_words > 0").toArrow().to_pandas())
    clean = seen[seen["label"] == 0]
    chance = np.concatenate([np.zeros(0), *clean["sums"]])
    # Half of all chance passages lie above the median m, so K n exp(-m) = half their number.
    final.log_k = float(np.log(max(len(chance), 1) / 2) + (np.median(chance) if len(chance) else 0.0)
                        - np.log(max(clean["n_words"].sum(), 1)))
    evidence = [sum(max(0.0, s - final.log_k - np.log(n)) for s in own) for own, n in zip(seen["sums"], seen["n_words"])]
    final.intercept, final.slope = _logistic(np.log1p(np.array(evidence)), seen["label"].to_numpy(float))
    final.slope = max(final.slope, 0.0)
    return final


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, text: str = "text",
                   with_text: bool = True) -> DataFrame:
    """Score every document row with a fitted model.

    Returns ``document`` (a struct of its columns; without its text unless ``with_text``), ``score``
    (0 to 1) and ``passages`` (first and last word, counted from 0, and evidence of each passage
    beyond chance).  Null and empty texts have no passages and get the score of no evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = [documents[c] for c in documents.columns if with_text or c != text] or [F.lit(None).cast("int").alias("none")]
    rows = documents.select(documents[text].alias("text"), F.struct(*kept).alias("document"))
    schema = T.StructType([rows.schema["document"], T.StructField("score", T.DoubleType()),
                           T.StructField("passages", _PASSAGES)])
    arrow = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            evidence, passages = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for first, _, data, found in tokens.text_words(batch.column(0), tokens.ALPHANUMERIC):
                size = np.diff(found.offsets)
                for k, runs in fitted.passages(data, found):
                    own = [(a, b, fitted.evidence(total, int(size[k]))) for a, b, total in runs]
                    passages[first + k] = [{"first_word": a, "last_word": b, "evidence": e} for a, b, e in own if e > 0]
                    evidence[first + k] = sum(e for _, _, e in own)
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(fitted.probability(evidence)),
                                              pa.array(passages, arrow.field(2).type)], schema=arrow)

    return rows.mapInArrow(score, schema)
