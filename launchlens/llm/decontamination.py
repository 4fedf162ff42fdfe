"""Find passages of benchmark items inside documents by winnowed fingerprints.

Both sides are cut into words (A-Z lower-cased; letters, digits and characters
outside ASCII).  Of every ``window - gram + 1`` consecutive grams of ``gram``
words the one with the smallest hash is kept as a fingerprint, so any ``window``
shared words hold at least one fingerprint that both sides kept.  Documents meet
the items' fingerprints in a map-side join, and every hit is extended word by
word in both directions until the shared run is known to reach ``window`` words.

The documents are never shuffled.  The benchmark reaches the executors in blocks
of at most ``block_bytes`` of text; a larger benchmark costs one more pass over
the documents for each further block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from launchlens.llm import tokens
from launchlens.session import checkpoint_root

_NO_GRAM = np.uint64(0xFFFFFFFFFFFFFFFF)
_PAIRS_AT_ONCE = 1 << 20
_SPANS = T.ArrayType(T.StructType([T.StructField("first_word", T.IntegerType()),
                                   T.StructField("last_word", T.IntegerType())]))
_ITEMS = T.ArrayType(T.StringType())


def winnow(words: np.ndarray, offsets: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are the smallest of some window within their text."""
    grams = tokens.gram_hashes(words, gram)
    room = tokens.room_after(offsets)[:len(grams)]
    grams = np.where(room >= gram, grams, _NO_GRAM)
    span = window - gram + 1
    size = max(len(grams) - span + 1, 0)
    least = grams[:size].copy()
    for k in range(1, span):
        np.minimum(least, grams[k:k + size], out=least)
    whole = room[:size] >= window
    kept = np.zeros(len(grams), dtype=bool)
    for k in range(span):
        kept[k:k + size] |= whole & (grams[k:k + size] == least)
    at = np.flatnonzero(kept)
    return at, grams[at]


class PassageIndex:
    """Fingerprints of a bounded block of benchmark items.

    Items with the same words are held once.  An item shorter than ``window``
    words is matched as a whole.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], gram: int, window: int):
        self.gram, self.window = gram, window
        texts = pa.array([text for _, text in items], pa.string())
        ids: dict[bytes, set[str]] = {}
        for first, _, _, found in tokens.text_words(texts, tokens.ALPHANUMERIC):
            for k in range(len(found.offsets) - 1):
                key = found.hashes[found.offsets[k]:found.offsets[k + 1]].tobytes()
                if key:
                    ids.setdefault(key, set()).add(items[first + k][0])
        self.ids = [sorted(x for x in group if x is not None) for group in ids.values()]
        sizes = np.array([len(key) // 8 for key in ids], dtype=np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.words = np.frombuffer(b"".join(ids), dtype=np.uint64)
        self.item = np.repeat(np.arange(len(sizes)), sizes)
        at, grams = winnow(self.words, self.offsets, gram, window)
        order = np.argsort(grams, kind="stable")
        self.at, self.grams = at[order], grams[order]
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for n in np.unique(sizes[sizes < window]):
            own = np.flatnonzero(sizes == n)
            hashes = tokens.gram_hashes(self.words, int(n))[self.offsets[own]]
            order = np.argsort(hashes)
            self.short[int(n)] = hashes[order], own[order]

    def hits(self, words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First word, word after the last, and item group of every shared run."""
        room = tokens.room_after(offsets)
        counts = np.diff(offsets)
        before = np.arange(len(words)) - np.repeat(offsets[:-1], counts)
        at, grams = winnow(words, offsets, self.gram, self.window)
        low, high = np.searchsorted(self.grams, grams), np.searchsorted(self.grams, grams, side="right")
        found = np.flatnonzero(high > low)
        at, low, many = at[found], low[found], (high - low)[found]
        upto = np.cumsum(many)
        first = 0
        while first < len(at):
            done = upto[first - 1] if first else 0
            last = max(int(np.searchsorted(upto, done + _PAIRS_AT_ONCE, side="right")), first + 1)
            n = many[first:last]
            here = np.repeat(at[first:last], n)
            rank = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            there = self.at[np.repeat(low[first:last], n) + rank]
            yield self._extended(words, before, room, here, there)
            first = last
        for n, (hashes, groups) in self.short.items():
            grams = tokens.gram_hashes(words, n)
            place = np.minimum(np.searchsorted(hashes, grams), len(hashes) - 1)
            here = np.flatnonzero((hashes[place] == grams) & (room[:len(grams)] >= n))
            yield here, here + n, groups[place[here]]

    def _extended(self, words, before, room, here, there):
        item = self.item[there]
        left, right = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
        most_left = np.minimum(before[here], there - self.offsets[item])
        most_right = np.minimum(room[here], self.offsets[item + 1] - there)
        going = np.arange(len(here))
        for k in range(1, self.window - self.gram + 1):
            going = going[most_left[going] >= k]
            going = going[words[here[going] - k] == self.words[there[going] - k]]
            left[going] = k
        going = np.arange(len(here))
        for k in range(self.window):
            going = going[most_right[going] > k]
            going = going[words[here[going] + k] == self.words[there[going] + k]]
            right[going] = k + 1
        long = (right >= self.gram) & (left + right >= self.window)
        return (here - left)[long], (here + right)[long], item[long]


def _search(index, batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words = np.zeros(batch.num_rows, np.int64)
        spans, items = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for first, _, _, found in tokens.text_words(batch.column(1), tokens.ALPHANUMERIC):
            offsets = found.offsets
            n_words[first:first + len(offsets) - 1] = np.diff(offsets)
            edge = np.zeros(len(found.hashes) + 1, np.int64)
            reached = []
            for start, end, group in index.value.hits(found.hashes, offsets):
                np.add.at(edge, start, 1)
                np.add.at(edge, end, -1)
                row = np.searchsorted(offsets, start, side="right") - 1
                reached.append(np.unique(np.stack([row, group]), axis=1))
            pairs = np.unique(np.concatenate(reached, axis=1), axis=1) if reached else np.zeros((2, 0), int)
            rows, begin = np.unique(pairs[0], return_index=True)
            for row in rows.tolist():
                for span in spans[first + row]:  # of earlier blocks of the benchmark
                    edge[offsets[row] + span["first_word"]] += 1
                    edge[offsets[row] + span["last_word"] + 1] -= 1
            hit = np.cumsum(edge) > 0
            for row, groups in zip(rows.tolist(), np.split(pairs[1], begin[1:])):
                own = np.concatenate([[False], hit[offsets[row]:offsets[row + 1]], [False]])
                turns = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2)
                spans[first + row] = [{"first_word": a, "last_word": b - 1} for a, b in turns.tolist()]
                items[first + row] = sorted({*items[first + row],
                                             *(x for g in groups.tolist() for x in index.value.ids[g])})
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1) if with_text else pa.nulls(batch.num_rows, schema.field(1).type),
             pa.array(spans, schema.field(2).type),
             pa.array(items, schema.field(3).type), pa.array(n_words)], schema=schema)


def find_passages(documents: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", gram: int = 5, window: int = 10,
                  block_bytes: int = 64 << 20, with_text: bool = True) -> DataFrame:
    """Mark the words of each document that lie in ``window`` consecutive words of an item.

    Returns one row per document row: ``document`` (a struct of all its columns, so no
    name can clash; its text is null unless ``with_text``), ``n_words``, ``n_hit`` (words hit), ``spans`` (first and last hit word
    of each run, counted from 0) and ``items`` (sorted ids, as text, of the items found).

    Null and empty texts have no words and no hits, on either side.  Repeated documents are
    judged row by row; repeated items count once.  An item with a null id marks words but is
    not listed.  With no items, nothing is hit.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must lie between 1 and window")
    spark = documents.sparkSession
    own = items.select(items[item_id].cast("string").alias("id"), items[item_text].alias("text"))
    total = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    found = documents.select(
        F.struct(*[documents[c] for c in documents.columns if c != text]).alias("document")
        if len(documents.columns) > 1 else F.struct(F.lit(None).cast("int").alias("_")).alias("document"),
        documents[text].cast("string").alias("text"),
        F.array().cast(_SPANS).alias("spans"), F.array().cast(_ITEMS).alias("items"))
    schema = T.StructType([*found.schema.fields[:2], T.StructField("spans", _SPANS),
                           T.StructField("items", _ITEMS), T.StructField("n_words", T.LongType())])
    for block in range(blocks):
        part = own if blocks == 1 else own.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(PassageIndex([tuple(r) for r in part.collect()], gram, window))
        if block:
            checkpoint_root(spark)
            found = found.select("document", "text", "spans", "items").checkpoint()
        found = _mapped(found, index, schema, with_text or block + 1 < blocks)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last_word"] - s["first_word"] + 1)
    row = F.struct(*[F.col("text").alias(c) if c == text else F.col("document")[c].alias(c)
                     for c in documents.columns])
    return found.select(row.alias("document"), "n_words", hit.alias("n_hit"), "spans", "items")


def _mapped(found: DataFrame, index, schema: T.StructType, with_text: bool) -> DataFrame:
    def search(batches):
        return _search(index, batches, to_arrow_schema(schema), with_text)

    return found.mapInArrow(search, schema)
