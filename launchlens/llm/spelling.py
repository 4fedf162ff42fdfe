"""Group spelling variants: words that one inserted, deleted or replaced letter tells apart.

A word is described by its length and by how often it has letters of each of ``GROUPS`` letter
groups.  One edit adds at most one to these counts and takes at most one away.  Arranged by
successive counts, the words form a trie, and a depth-first search that may spend a surplus of
one and a deficit of one reaches every word that an edit could lead to; the words at the leaves
are then compared letter by letter.

The trie is cut where a branch holds few enough words for one task.  The cuts, one for several
thousand words, are searched first: they tell which branches a word has to visit.  Each branch is
then searched as a group of its own, so neither a task nor the driver ever holds the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.llm.tables import counted, written

GROUPS = 15
LEVELS = GROUPS + 1
LETTERS_PER_BRANCH = 300_000
_ANY = -1
_CELLS_AT_ONCE = 1 << 22


def letter_counts(words: np.ndarray) -> np.ndarray:
    """A row for each word of a fixed-width string array: its length, then the letters of each group."""
    codes = words.view(np.uint32).reshape(len(words), -1)
    counts = np.zeros((len(words), LEVELS), np.int32)
    counts[:, 0] = (codes != 0).sum(axis=1)
    row, at = np.nonzero(codes)
    np.add.at(counts, (row, codes[row, at] % GROUPS + 1), 1)
    return counts


class CountTrie:
    """Rows of letter counts, arranged by successive columns.  ``_ANY`` ends a row that stands for a whole branch."""

    def __init__(self, counts: np.ndarray, leaf_size: int = 1):
        self.order = np.lexsort(counts.T[::-1])
        self.counts, self.leaf_size = counts[self.order], leaf_size

    def search(self, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Leaves as (rows of the trie, rows of ``asked`` that reach them).

        A row reaches what it could become by replacing or inserting one letter.
        """
        start = np.zeros(len(asked), np.int8)
        stack = [(0, 0, len(self.counts), np.arange(len(asked)), start, start)]
        while stack:
            level, first, last, who, surplus, deficit = stack.pop()
            if last - first <= self.leaf_size or level == LEVELS or self.counts[first, level] == _ANY:
                yield self.order[first:last], who
                continue
            column, own = self.counts[first:last, level], asked[who, level]
            edges = np.flatnonzero(np.diff(column, prepend=column[0] - 1, append=column[-1] + 1))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                more = column[a] - own
                if level == 0:  # a longer word leaves no letter to be taken away
                    fits = np.flatnonzero((more == 0) | (more == 1))
                    up, down = start[:len(fits)], more[fits].astype(np.int8)
                else:
                    up, down = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
                    fits = np.flatnonzero((up <= 1) & (down <= 1))
                    up, down = up[fits].astype(np.int8), down[fits].astype(np.int8)
                if len(fits):
                    stack.append((level + 1, first + a, first + b, who[fits], up, down))


def one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For pairs of words as rows of code points: does one replaced or inserted letter lead from left to right?

    Rows end in zeros; ``longer`` is one column wider than ``shorter``.
    """
    differs = shorter != longer[:, :-1]
    same_length = (shorter != 0).sum(axis=1) == (longer != 0).sum(axis=1)
    first = np.where(differs.any(axis=1), differs.argmax(axis=1), shorter.shape[1])
    after = np.arange(shorter.shape[1]) >= first[:, None]
    shifted = ((shorter != longer[:, 1:]) & after).any(axis=1)
    return np.where(same_length, differs.sum(axis=1) == 1, ~shifted)


def _branches(words: DataFrame, most: int) -> np.ndarray:
    """The cuts of the trie: the shortest count prefixes that hold at most ``most`` letters of words."""
    counts = written(words.mapInArrow(_with_counts, "counts array<int>, letters long")
                     .groupBy("counts").agg(F.sum("letters").alias("letters")), "letter-counts")
    done, open_at = [], None
    for level in range(1, LEVELS + 1):
        rows = counts.withColumn("prefix", F.slice("counts", 1, level))
        if open_at is not None:
            rows = rows.join(F.broadcast(open_at), F.slice("counts", 1, level - 1) == F.col("parent"), "left_semi")
        # At most one open prefix for ``most`` letters, each with a handful of successors.
        found = rows.groupBy("prefix").agg(F.sum("letters").alias("letters")).collect()
        large = [r["prefix"] for r in found if r["letters"] > most and level < LEVELS]
        done += [r["prefix"] for r in found if r["letters"] <= most or level == LEVELS]
        if not large:
            break
        open_at = words.sparkSession.createDataFrame([(p,) for p in large], "parent array<int>")
    return np.array([[*p, *[_ANY] * (LEVELS - len(p))] for p in done], np.int32).reshape(-1, LEVELS)


def _with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _ in _by_width(batch):
            counts = letter_counts(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.list_(pa.int32())), pa.array(counts[:, 0].astype(np.int64))],
                names=["counts", "letters"])


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of a batch as fixed-width arrays with their rows; long words apart, so that they widen no others."""
    words = batch.column(0).to_pylist()
    order = sorted(range(len(words)), key=lambda k: len(words[k]))
    first = 0
    while first < len(order):
        width = 2 * len(words[order[first]]) + 8
        last = first
        while last < len(order) and len(words[order[last]]) <= width and (last == first or (last - first) * width < _CELLS_AT_ONCE):
            last += 1
        rows = order[first:last]
        yield np.array([words[k] for k in rows]), np.array(rows)
        first = last


def _visits(branches: np.ndarray):
    """Send each word to every branch that may hold a neighbour, and mark the one that it lives in."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = CountTrie(branches)
        for batch in batches:
            for words, rows in _by_width(batch):
                counts = letter_counts(words)
                for (branch,), who in trie.search(counts):
                    home = ((branches[branch] == _ANY) | (branches[branch] == counts[who])).all(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(who), branch)), pa.array(home), *batch.take(pa.array(rows[who])).columns],
                        names=["branch", "home", "word", "n"])
    return send


def _products(left: np.ndarray, right: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All combinations of groups of ``left[k]`` and ``right[k]`` members: pair, member left, member right."""
    upto = np.cumsum(left * right)
    for first in range(0, int(upto[-1]) if len(upto) else 0, most):
        flat = np.arange(first, min(first + most, int(upto[-1])))
        pair = np.searchsorted(upto, flat, side="right")
        flat -= upto[pair] - left[pair] * right[pair]
        yield pair, flat // right[pair], flat % right[pair]


def _neighbours(table: pa.Table) -> pa.Table:
    """Of the words of a branch and its visitors: how many near words each has here, and the most frequent one.

    Words with equal counts are searched as one.
    """
    words = np.array(table.column("word").to_pylist())
    counts = letter_counts(words)
    order = np.lexsort((words, *counts.T[::-1]))
    words, counts = words[order], counts[order]
    n, home = table.column("n").to_numpy()[order], table.column("home").to_numpy()[order]
    codes = words.view(np.uint32).reshape(len(words), -1)
    codes = np.pad(codes.astype(np.uint8) if codes.max() < 256 else codes, ((0, 0), (0, 1)))
    starts = np.flatnonzero(np.append(True, (counts[1:] != counts[:-1]).any(axis=1)))
    sizes, counts = np.diff(np.append(starts, len(words))), counts[starts]
    at_home = np.flatnonzero(home[starts])
    rank = np.empty(len(words), np.int64)
    rank[np.lexsort((words, -n))] = np.arange(len(words))
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))

    def compare(left, right):
        change = counts[right, 1:] - counts[left, 1:]
        fits = (np.maximum(change, 0).sum(axis=1) <= 1) & (np.maximum(-change, 0).sum(axis=1) <= 1)
        # Of two words of equal length, the one that stands first looks for the other.
        fits &= (counts[right, 0] > counts[left, 0]) | (left <= right)
        left, right = left[fits], right[fits]
        for pair, one, other in _products(sizes[left], sizes[right], _CELLS_AT_ONCE // codes.shape[1]):
            one, other = starts[left[pair]] + one, starts[right[pair]] + other
            near = one_edit_apart(codes[one][:, :-1], codes[other]) & ((left[pair] != right[pair]) | (one < other))
            for a, b in ((one[near], other[near]), (other[near], one[near])):
                np.add.at(n_near, a, 1)
                np.minimum.at(best, a, rank[b])

    pending, size = [], 0
    for leaf, who in CountTrie(counts[at_home], leaf_size=8).search(counts):
        pending.append((np.tile(who, len(leaf)), np.repeat(at_home[leaf], len(who))))
        size += len(leaf) * len(who)
        if size > _CELLS_AT_ONCE // LEVELS:
            compare(*map(np.concatenate, zip(*pending)))
            pending, size = [], 0
    if pending:
        compare(*map(np.concatenate, zip(*pending)))
    found = np.flatnonzero(n_near)
    at = np.argsort(rank)[best[found]]
    return pa.table({"word": pa.array(words[found].tolist(), pa.string()), "n": pa.nulls(len(found), pa.int64()),
                     "n_near": n_near[found], "form": pa.array(words[at].tolist(), pa.string()), "form_n": n[at]})


def near_words(words: DataFrame, letters_per_branch: int = LETTERS_PER_BRANCH) -> DataFrame:
    """For each row of distinct ``word`` and ``n``: ``n_near``, and the near word of largest n as ``form``, ``form_n``."""
    # The search takes far longer than the size of its input suggests, so tasks follow the letters.
    parts = (words.agg(F.sum(F.length("word"))).first()[0] or 0) * 4 // letters_per_branch + 1
    words = words.select("word", "n").repartition(parts, "word")
    branches = _branches(words.select("word"), letters_per_branch)
    visits = words.mapInArrow(_visits(branches), "branch long, home boolean, word string, n long")
    near = visits.repartition(max(len(branches), 1), "branch").groupBy("branch").applyInArrow(
        _neighbours, "word string, n long, n_near long, form string, form_n long")
    alone = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"),
                         F.lit(None).cast("long").alias("form_n"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return alone.unionByName(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word with a form leads to; the way left halves with each round."""
    known = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = counted(known.select(F.col("word").alias("at"), F.col("root").alias("next")))
        further = known.join(onward, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further = written(further, "roots")
        if not further.where("moved").limit(1).count():
            return further.select("word", "root")
        known = further.select("word", "root")


def spelling_variants(words: DataFrame, *, word: str = "word", min_letters: int = 5, min_count: int = 3,
                      times: int = 2, letters_per_branch: int = LETTERS_PER_BRANCH) -> DataFrame:
    """Lead each spelling to a more frequent one that a single letter tells apart from it.

    ``words`` has a row for every occurrence of a word.  Words of ``min_letters`` code points and
    ``min_count`` occurrences or more are judged.  Returns ``word``, its ``form`` (the near word with
    the most occurrences, the first in code-point order among equals, if it has ``times`` as many as the
    word or more; else null), its ``root`` (where following the forms ends; the word itself without one),
    ``n``, ``n_near`` (near words) and ``form_n``.

    Null words are left out.  Repeated rows are occurrences.  ``letters_per_branch`` only sets how
    many words one task compares, not which; very long words are searched like others.
    """
    found = words.select(F.col(word).alias("word")).where(F.length("word") >= min_letters)
    found = written(found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "word-counts")
    led = F.col("form_n") >= times * F.col("n")
    found = written(near_words(found, letters_per_branch).withColumns({
        "form": F.when(led, F.col("form")), "form_n": F.when(led, F.col("form_n"))}), "near-words")
    roots = _roots(found.where("form IS NOT NULL")).withColumnRenamed("word", "_word")
    return found.join(counted(roots), F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(text: Column, letters: str = r"A-Za-zÀ-ÿ") -> Column:
    """Array of the longest runs of the given letters in a text; null has none, and empty strings may stand between."""
    return F.split(text, f"[^{letters}]+")
