"""Boosted regression trees fitted on all rows, several models at a time.

The rows are kept as blocks with one byte per feature.  For each level of a tree one short job counts
the rows and adds up the residuals per node and value bin; the driver gets these sums only and chooses
the splits.  Models that differ in the rows they learn from share these jobs.

Residuals are rounded to about a millionth of the label range.  As whole numbers their sums are exact,
so the order in which tasks end doesn't change a tree.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Up to so many rows one task grows the trees, as starting a job for each level takes longer than the work.
FEW_ROWS = 50_000
#: So many rows at most are left to one task otherwise.
MOST_ROWS = 2_000_000
#: So many trees build on each other's stored scores; then scores are computed from the rows again.
CHAIN = 50
_BLOCK, _PIECE = 1 << 16, 1 << 13
#: Residuals are whole numbers below 2^20, so a block's sum stays below half of this.
_ONE_ROW = float(1 << 37)


@dataclass
class BoostedTrees:
    """Complete binary trees: node ``i`` leads to ``2i + 1``, or to ``2i + 2`` if its feature's bin is above its own."""

    features: list[str]
    edges: list[list[float]]
    base: float
    split_feature: list[list[int]]
    split_bin: list[list[int]]
    leaves: list[list[float]]
    gains: list[float]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the column ``prediction``."""
        def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            trees = [(np.array(f), np.array(b), np.array(v)) for f, b, v in zip(self.split_feature, self.split_bin, self.leaves)]
            for batch in batches:
                codes = _binned(batch, self.edges)
                score = np.full(codes.shape[1], self.base)
                for feature, limit, leaves in trees:
                    node = np.zeros(codes.shape[1], np.intp)
                    while node.size and node[0] < len(feature):
                        node = _next_node(codes, node, feature, limit)
                    score += leaves.take(node - len(feature))
                yield pd.Series(score)

        predicted = F.pandas_udf(predict, "double")
        return rows.withColumn("prediction", predicted(*[F.col(f).cast("double") for f in self.features]))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        return cls(**json.loads(spark.read.text(path).first()["value"]))


def _binned(columns: Iterable, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """One row per feature: how many of its edges lie below each value (all of them for NaN)."""
    return np.stack([np.searchsorted(e, c).astype(np.uint8) for e, c in zip(edges, columns)])


def _next_node(codes: np.ndarray, node: np.ndarray, feature: np.ndarray, limit: np.ndarray) -> np.ndarray:
    at = feature.take(node) * codes.shape[1] + np.arange(codes.shape[1])
    return 2 * node + 1 + (codes.ravel().take(at) > limit.take(node))


def _bundles(sizes: list[int]) -> list[list[tuple[int, int]]]:
    """Features whose joint values fit in one byte, so that one count serves them all: (feature, stride) each."""
    bundles, filled = [], []
    for f in sorted(range(len(sizes)), key=sizes.__getitem__):
        at = next((i for i, n in enumerate(filled) if n * sizes[f] <= 256), len(bundles))
        if at == len(bundles):
            bundles.append([])
            filled.append(1)
        bundles[at].append((f, filled[at]))
        filled[at] *= sizes[f]
    return bundles


class _Splits:
    """Every possible split, and which joint values of its bundle lie on its left."""

    def __init__(self, sizes: list[int]):
        self.bundles, self.left, feature, limit = _bundles(sizes), [], [], []
        self.widths = [int(np.prod([sizes[f] for f, _ in bundle])) for bundle in self.bundles]
        for bundle, width in zip(self.bundles, self.widths):
            here = [(f, b, np.arange(width) // stride % sizes[f] <= b) for f, stride in bundle for b in range(sizes[f] - 1)]
            self.left.append(np.array([below for *_, below in here], float).reshape(len(here), width).T)
            feature += [f for f, *_ in here]
            limit += [b for _, b, _ in here]
        # The last choice leaves all rows of a node on the left.
        self.feature, self.limit = np.array([*feature, 0]), np.array([*limit, 255])

    def best(self, sums: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
        """Per node the best split's feature and bin, its gain, and rows and residuals on both sides."""
        ends = np.cumsum(self.widths)
        total = sums[..., :ends[0]].sum(-1, keepdims=True)
        left = np.concatenate([*(sums[..., end - width:end] @ below for end, width, below in zip(ends, self.widths, self.left)),
                               total], -1)
        right = total - left
        square = lambda side: side[1] ** 2 / np.maximum(side[0], 1)
        gain = np.where((left[0] >= least) & (right[0] >= least), square(left) + square(right) - square(total), -1.0)
        gain[:, -1] = 0.0
        chosen = gain.argmax(-1)
        pick = lambda values: np.take_along_axis(values, chosen[..., None], -1)[..., 0]
        side = np.stack([np.take_along_axis(s, np.broadcast_to(chosen[None, :, None], (2, len(chosen), 1)), -1)[..., 0]
                         for s in (left, right)], -1)
        return self.feature[chosen], self.limit[chosen], pick(gain), side


@dataclass
class _Block:
    """Some rows, which models learn from them, and their scores so far; one row of ``used`` and ``score`` per model."""

    number: int
    codes: np.ndarray
    label: np.ndarray
    used: np.ndarray
    score: np.ndarray

    def learn(self, trees: list[list[tuple]]) -> "_Block":
        """Add what each model's new trees say."""
        for score, new in zip(self.score, trees):
            for levels, leaves in new:
                score += leaves.take(self._nodes(levels))
        return self

    def _nodes(self, levels: list[tuple]) -> np.ndarray:
        node = np.zeros(len(self.label), np.intp)
        for feature, limit in levels:
            node = _next_node(self.codes, node, feature, limit) - 1
        return node

    def sums(self, growing: list[tuple], bundles: list, widths: list[int], unit: float, drawn: float, seed: list[int]) -> np.ndarray:
        """Rows and residuals per model, slot and joint value; nodes of slot -1 are left out."""
        draw = np.random.default_rng([*seed, self.number]).random(len(self.label), np.float32) < drawn
        joint = [sum(self.codes[f] * np.uint8(stride % 256) for f, stride in bundle) for bundle in bundles]
        result = []
        for (levels, slots), used, score in zip(growing, self.used, self.score):
            slot, n_slots = slots.take(self._nodes(levels)), max(1, len(slots) // 2)
            rows = np.flatnonzero(used & draw & (slot >= 0))
            residual = np.clip(np.rint((self.label.take(rows) - score.take(rows)) / unit), 1 - 2 ** 20, 2 ** 20 - 1)
            start, weight = slot.take(rows) * 256, residual + _ONE_ROW
            found = np.concatenate([np.bincount(start + values.take(rows), weight, n_slots * 256).reshape(n_slots, 256)[:, :width]
                                    for values, width in zip(joint, widths)], -1)
            n = np.rint(found / _ONE_ROW)
            result.append(np.stack([n, found - n * _ONE_ROW]))
        return np.stack(result)


class _Growth:
    """One model while it grows."""

    def __init__(self, base: float, n_features: int):
        self.base, self.gains, self.trees = base, np.zeros(n_features), []

    def start_tree(self) -> None:
        self.splits, self.slots = [], np.zeros(1, int)

    def split(self, counted: np.ndarray, splits: _Splits, least: int) -> None:
        """Split all nodes of a level.  Of two sisters only the smaller one was counted; the other has the rest."""
        if self.splits:
            both = np.stack([counted, self.sums - counted], 2)
            both[:, self.right_is_smaller] = both[:, self.right_is_smaller, ::-1]
            counted = both.reshape(2, -1, counted.shape[-1])
        feature, limit, gain, self.sides = splits.best(counted, least)
        self.splits.append((feature, limit))
        self.sums, nodes = counted, np.arange(len(feature))
        np.add.at(self.gains, feature, gain)
        self.right_is_smaller = self.sides[0, :, 1] < self.sides[0, :, 0]
        self.slots = np.full(2 * len(nodes), -1)
        self.slots[2 * nodes + self.right_is_smaller] = nodes

    def end_tree(self, scale: float) -> None:
        self.trees.append((self.splits, (self.sides[1] / np.maximum(self.sides[0], 1)).ravel() * scale))

    def finished(self, features: list[str], edges: list[list[float]]) -> BoostedTrees:
        whole = lambda part: [np.concatenate([level[part] for level in levels]).tolist() for levels, _ in self.trees]
        return BoostedTrees(features, edges, self.base, whole(0), whole(1), [leaves.tolist() for _, leaves in self.trees],
                            self.gains.tolist())


class _Blocks:
    """The blocks of a small table, all in one task."""

    def __init__(self, blocks: Iterable[_Block]):
        self.blocks = list(blocks)

    def learn(self, models: list[_Growth]) -> None:
        """Let the scores follow each model's last tree."""
        for block in self.blocks:
            block.learn([m.trees[-1:] for m in models])

    def total(self, count: Callable[[_Block], np.ndarray]) -> np.ndarray:
        return reduce(np.add, map(count, self.blocks))


class _SpreadBlocks:
    """Blocks over many tasks; their scores are stored after every tree."""

    def __init__(self, blocks: RDD):
        self.blocks = self.scored = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self.before = None

    def learn(self, models: list[_Growth]) -> None:
        done = len(models[0].trees)
        anew = done % CHAIN == 0 or self.scored is self.blocks
        new = [m.trees if anew else m.trees[-1:] for m in models]
        self.before = None if self.scored is self.blocks else self.scored
        self.scored = (self.blocks if anew else self.scored).map(lambda block: block.learn(new))
        self.scored.persist(StorageLevel.MEMORY_AND_DISK)

    def total(self, count: Callable[[_Block], np.ndarray]) -> np.ndarray:
        counted = self.scored.map(count).reduce(np.add)
        if self.before:  # the new scores are stored by now
            self.before.unpersist()
            self.before = None
        return counted

    def forget(self) -> None:
        self.scored.unpersist()
        self.blocks.unpersist()


def _grow(blocks: _Blocks | _SpreadBlocks, models: list[_Growth], splits: _Splits, unit: float, p: dict) -> list[_Growth]:
    bundles, widths, drawn = splits.bundles, splits.widths, float(p["subsample"])
    for tree in range(int(p["n_trees"])):
        if tree:
            blocks.learn(models)
        for model in models:
            model.start_tree()
        for _ in range(int(p["max_depth"])):
            growing, seed = [(m.splits, m.slots) for m in models], [int(p["seed"]), tree]
            counted = blocks.total(lambda block: block.sums(growing, bundles, widths, unit, drawn, seed))
            for model, sums in zip(models, counted):
                model.split(sums, splits, int(p["min_rows_per_leaf"]))
        for model in models:
            model.end_tree(unit * float(p["learning_rate"]))
    return models


def _edges(values: Sequence[float] | None) -> list[float]:
    """Midpoints between the distinct values."""
    known = sorted({v for v in values or () if v == v})
    return [a + (b - a) / 2 for a, b in zip(known, known[1:])]


def fit_boosted_trees(matrix: DataFrame, features: Sequence[str], uses: Sequence[Column], p: dict) -> list[BoostedTrees]:
    """One model per condition in ``uses``, fitted on all rows that meet it.

    ``matrix`` has the features and ``label``.  ``p`` holds n_trees, max_depth, learning_rate, subsample,
    min_rows_per_leaf, seed and, if wanted, max_bins.
    """
    context, features, n_bins = matrix.sparkSession.sparkContext, list(features), min(int(p.get("max_bins", 128)), 250)
    value = [F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features)]
    places = [i / n_bins for i in range(n_bins + 1)]
    n, low, high, *found = matrix.agg(
        F.count("*"), F.min("label"), F.max("label"), *[F.avg(F.when(use, F.col("label"))) for use in uses],
        *[F.percentile_approx(v, places, 20 * n_bins) for v in value]).first()
    edges = [_edges(values) for values in found[len(uses):]]
    models = [_Growth(mean or 0.0, len(features)) for mean in found[:len(uses)]]
    if n:
        base = np.array([[m.base] for m in models], np.float32)

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in (b.iloc[i:i + _PIECE] for b in batches for i in range(0, len(b), _PIECE)):
                columns = [batch.iloc[:, i].to_numpy() for i in range(batch.shape[1])]
                codes, (number, label, *used) = _binned(columns, edges), columns[len(edges):]
                yield pd.DataFrame({"block": [pickle.dumps((int(number[0]), codes, label, np.stack(used).astype(bool)))]})

        def join(packed: Iterator) -> Iterator[_Block]:
            """Blocks of up to ``_BLOCK`` rows from the smaller pieces."""
            held, size = [], 0
            for row in packed:
                held.append(pickle.loads(row[0]))
                size += len(held[-1][2])
                if size > _BLOCK - _PIECE:
                    yield joined(held)
                    held, size = [], 0
            if held:
                yield joined(held)

        def joined(held: list[tuple]) -> _Block:
            codes, label, used = (np.concatenate([part[i] for part in held], -1) for i in (1, 2, 3))
            return _Block(held[0][0], codes, label, used, np.repeat(base, len(label), 1))

        tasks = 1 if n <= FEW_ROWS else max(context.defaultParallelism, -(-n // MOST_ROWS))
        rows = matrix.select(*value, F.col("label").cast("double"), *[
            F.coalesce(use, F.lit(False)).alias(f"use{i}") for i, use in enumerate(uses)]).repartition(tasks)
        numbered = rows.select(*rows.columns[:len(features)], F.monotonically_increasing_id().alias("number"),
                               *rows.columns[len(features):])
        blocks = numbered.mapInPandas(pack, "block binary").rdd.mapPartitions(join)
        splits, unit = _Splits([len(e) + 1 for e in edges]), (high - low) / 2 ** 19 or 1.0
        if tasks == 1:
            models = blocks.mapPartitions(lambda mine: _grow(_Blocks(mine), models, splits, unit, p)).collect()
        else:
            spread = _SpreadBlocks(blocks)
            models = _grow(spread, models, splits, unit, p)
            spread.forget()
    return [m.finished(features, edges) for m in models]
