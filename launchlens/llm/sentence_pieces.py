"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

A text is cut into the pieces whose log scores have the largest sum.  All pieces that
start at a byte are found by walking a double-array trie, the best cut by the Viterbi
recursion.  Pieces never continue past a word's end, so each distinct word of a block of
texts is cut once, and all of them are cut together, one byte position after another.

A vocabulary that was built by merging pairs states the rank of each piece instead of a log
score.  Ranks follow frequency, so Zipf's law turns them into log probabilities: the share of
the piece of rank r is proportional to 1 / r.

Spaces are kept as part of the words that they precede, and a text starts with one more.
Characters outside the vocabulary are written as the pieces of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from launchlens.llm import tokens

MARKER = "▁"
_SPACE = 32
_UNKNOWN_PENALTY = 10.0
_IDS = T.ArrayType(T.IntegerType(), containsNull=False)


class DoubleArrayTrie:
    """Keys of bytes with their numbers: state s goes to base[s] + byte where check holds s."""

    def __init__(self, keys: list[bytes]):
        tree: dict = {}
        for number, key in enumerate(keys):
            node = tree
            for byte in key:
                node = node.setdefault(byte, {})
            if key:
                node[-1] = number
        nodes = [tree]
        for node in nodes:
            nodes.extend(child for code, child in node.items() if code >= 0)
        size = 512 + len(nodes) + 257 * sum(len(node) > 1 for node in nodes)
        self.base, self.check = np.zeros(size, np.int32), np.full(size + 256, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        taken, hole, branch, last = bytearray(size + 256), 1, 0, 0
        taken[0] = 1
        waiting = [(0, tree)]
        for state, node in waiting:
            self.value[state] = node.pop(-1, -1)
            if not node:
                continue
            codes = sorted(node)
            if len(codes) == 1:  # fills the holes that branching nodes have left
                while taken[hole] or hole < codes[0]:
                    hole += 1
                base = hole - codes[0]
            else:  # searches on from the last branching node, so building takes linear time
                while any(taken[branch + c] for c in codes):
                    branch += 1
                base = branch
            self.base[state] = base
            for c in codes:
                taken[base + c], self.check[base + c] = 1, state
                waiting.append((base + c, node[c]))
            last = max(last, base + codes[-1])
        self.base, self.value, self.check = self.base[:last + 1], self.value[:last + 1], self.check[:last + 257]

    def matches(self, data: np.ndarray, starts: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every key found at the starts, within their room: index of the start, length, number."""
        state, at, found = np.zeros(len(starts), np.int32), np.arange(len(starts)), []
        length = 0
        while len(at):
            going = room[at] > length
            at, state = at[going], state[going]
            following = self.base[state] + data[starts[at] + length]
            going = self.check[following] == state
            at, state = at[going], following[going]
            length += 1
            hit = self.value[state] >= 0
            found.append((at[hit], np.full(hit.sum(), length), self.value[state[hit]]))
        if not found:
            return tuple(np.zeros(0, np.int64) for _ in range(3))
        return tuple(np.concatenate(x) for x in zip(*found))


def log_scores(scores: np.ndarray) -> np.ndarray:
    """The pieces' log probabilities: their scores, or by Zipf's law if those are whole numbers and so only ranks."""
    if not np.array_equal(scores, np.round(scores)):
        return scores
    rank = np.empty(len(scores))
    rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
    return -np.log(rank) - np.log((1 / rank).sum())


class PieceCodec:
    """A vocabulary's pieces with scores, ready to encode and decode blocks of texts.

    The vocabulary must leave characters as they are, and its pieces may hold spaces only at
    their start.  Without byte pieces, a character outside the vocabulary becomes ``<unk>``.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        if model.normalize("Ａ  ﬁ ") != f"{MARKER}Ａ{MARKER}{MARKER}ﬁ{MARKER}":
            raise ValueError("the vocabulary rewrites texts before it encodes them")
        if any(MARKER in name.lstrip(MARKER) for name in names):
            raise ValueError("a piece holds a space after other characters")
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        self.scores = np.array([model.get_score(i) for i in ids])
        self.scores[plain] = log_scores(self.scores[plain])
        self.trie = DoubleArrayTrie([n.replace(MARKER, " ").encode() if p else b"" for n, p in zip(names, plain)])
        self.unknown = model.unk_id()
        self.unknown_score = self.scores[plain].min() - _UNKNOWN_PENALTY
        self.byte_ids = np.full(256, -1, np.int32)
        texts = []
        for i, name in enumerate(names):
            if model.is_byte(i):
                byte = int(name[3:5], 16)
                self.byte_ids[byte] = i
                texts.append(bytes([byte]))
            else:
                texts.append(" ⁇ ".encode() if i == self.unknown else name.replace(MARKER, " ").encode() * plain[i])
        self.text_sizes = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.texts = np.frombuffer(b"".join(texts), np.uint8)

    def _cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of each word ``data[start:end]``, end to end, and how many each word has."""
        sizes = ends - starts
        data = data[_ranges(starts, sizes)]
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(sizes)), sizes)
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        room = (first + sizes)[word[chars]] - chars
        char_size = np.minimum(np.diff(np.append(chars, len(data))), room)
        at, length, piece = self.trie.matches(data, chars, room)
        whole = (length == char_size[at]).nonzero()[0]
        lone = np.ones(len(chars), bool)
        lone[at[whole]] = False
        lone = np.flatnonzero(lone)  # characters that no piece of their own covers
        source = chars[np.concatenate([at, lone])]
        length = np.concatenate([length, char_size[lone]])
        piece = np.concatenate([piece, np.full(len(lone), -1, piece.dtype)])
        score = np.where(piece < 0, self.unknown_score, self.scores[piece])
        # Node p + word is the place before byte p of a word; each word has one node more than bytes.
        of = word[source]
        offset = source - first[of]
        short = offset.max(initial=0) < 1 << 16  # 16-bit numbers are sorted in linear time
        order = np.argsort(offset.astype(np.uint16) if short else offset, kind="stable")
        source, length, piece, score, of = (x[order] for x in (source, length, piece, score, of))
        steps = np.searchsorted(offset[order], np.arange(offset.max(initial=0) + 2))
        source, best = source + of, np.full(len(data) + len(sizes), -np.inf)
        target, via = source + length, np.zeros(len(best), np.int64)
        best[first + np.arange(len(sizes))] = 0.0
        for a, b in zip(steps[:-1], steps[1:]):  # within a step no two pieces end at one node
            if a < b:
                total = best[source[a:b]] + score[a:b]
                better = np.flatnonzero(total > best[target[a:b]])
                best[target[a + better]] = total[better]
                via[target[a + better]] = a + better
        begin = first + np.arange(len(sizes))
        node, open_words, taken = begin + sizes, np.arange(len(sizes)), []
        while len(open_words):
            edge = via[node[open_words]]
            taken.append(edge)
            node[open_words] = source[edge]
            open_words = open_words[node[open_words] > begin[open_words]]
        edges = np.sort(_by_place(np.concatenate(taken) if taken else np.zeros(0, np.int64), source))
        edges = edges & 0xFFFFFFFF
        lone = piece[edges] < 0
        as_bytes = lone & (self.byte_ids[0] >= 0)
        count = np.where(as_bytes, length[edges], 1)
        out = np.repeat(np.where(lone, self.unknown, piece[edges]), count)
        spread = np.repeat(as_bytes, count)
        byte_at = _ranges((source - of)[edges][as_bytes], length[edges][as_bytes])
        out[spread] = self.byte_ids[data[byte_at]]
        return out.astype(np.int32), np.bincount(of[edges], count, len(sizes)).astype(np.int64)

    def encode(self, column: pa.Array) -> pa.Array:
        """Piece ids of each text; null and empty texts have none."""
        texts = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), MARKER, " ")
        texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts,
                           pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts,
                                                       pa.scalar("", pa.large_string())))
        data, offsets = tokens.text_bytes(texts)
        ids, sizes = [], []
        for a, b in tokens.row_blocks(offsets):
            part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            space = part == _SPACE
            space[1:] &= part[:-1] != _SPACE
            space[own[:-1][own[:-1] < own[1:]]] = True
            starts = np.flatnonzero(space)
            ends = np.append(starts[1:], len(part))[:len(starts)]
            _, one, which = np.unique(tokens.slice_hashes(part, starts, ends), return_index=True, return_inverse=True)
            pieces, count = self._cut(part, starts[one], ends[one])
            ids.append(pieces[_ranges((np.cumsum(count) - count)[which], count[which])])
            total = np.concatenate([[0], np.cumsum(count[which])])
            sizes.append(np.diff(total[np.searchsorted(starts, own)]))
        ends = np.cumsum(np.concatenate(sizes)) if sizes else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                        pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32), pa.int32()))

    def decode(self, column: pa.Array) -> pa.Array:
        """Text of each list of piece ids; null for null.  Bytes that form no character become U+FFFD."""
        column = column.cast(pa.large_list(pa.int32()))
        ids, ends = column.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())
        sizes = self.text_sizes[ids]
        data = self.texts[_ranges(self.text_starts[ids], sizes)]
        at = np.concatenate([[0], np.cumsum(sizes)])
        offsets = at[np.concatenate([[0], ends])]
        start, end = offsets[:-1], offsets[1:]
        start = start + ((start < end) & (np.append(data, 0)[np.minimum(start, len(data))] == _SPACE))
        data = data.tobytes()
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist())]
        return pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its size."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _by_place(edges: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Edge numbers below the places where they start, so that sorting puts them in text order."""
    return (source[edges] << 32) | edges


def encode_pieces(documents: DataFrame, model_file: str, *, text: str = "text") -> DataFrame:
    """Encode every document row: ``document`` (a struct of its columns but the text), ``pieces``,
    and ``lossless``, whether decoding gives the text back (U+2581 decodes as a space).

    Null and empty texts have no pieces; a null text counts as lossless.  Texts may be of any length, and
    repeated rows are each returned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(PieceCodec(model_file))
    kept = [documents[c] for c in documents.columns if c != text] or [F.lit(None).cast("int").alias("none")]
    rows = documents.select(documents[text].alias("text"), F.struct(*kept).alias("document"))
    schema = T.StructType([rows.schema["document"], T.StructField("pieces", _IDS),
                           T.StructField("lossless", T.BooleanType())])
    arrow = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                pieces = shared.value.encode(part.column(0))
                same = pc.equal(shared.value.decode(pieces), pc.fill_null(part.column(0), ""))
                yield pa.RecordBatch.from_arrays([part.column(1), pieces.cast(arrow.field(1).type), same], schema=arrow)

    return rows.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str, *, pieces: str = "pieces") -> DataFrame:
    """Every column of the table with ``decoded``, the text of its pieces; null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceCodec(model_file))
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())])
    arrow, at = to_arrow_schema(schema), encoded.columns.index(pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, shared.value.decode(batch.column(at))], schema=arrow)

    return encoded.mapInArrow(decode, schema)
