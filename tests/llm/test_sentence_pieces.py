"""Pieces against the sentencepiece library, told to read the vocabulary as a unigram model."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from launchlens.llm.sentence_pieces import DoubleArrayTrie, PieceCodec, decode_pieces, encode_pieces, log_scores


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """The public vocabulary with bounded scores, which the library's single precision can add up."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = max(piece.score, -32000.0) / 1024
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def some_texts():
    rng = random.Random(4)
    bits = ["the ", "tion", " ", "  ", "\n", "é", "日本", "𝒳", "\t", "0", "idiot", "Über", "\x00", "ing", ", ", "ﬁ", "x" * 40]
    texts = ["", " ", "a", " a", "word " * 3000, "y" * 5000, "日" * 700, "𝒳" * 900, " " * 100]
    return texts + ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 60))) for _ in range(1500)]


def test_same_scores_as_the_library(unigram):
    library, codec, texts = SentencePieceProcessor(model_file=unigram), PieceCodec(unigram), some_texts()
    ours = codec.encode(pa.array(texts)).to_pylist()
    same = 0
    for text, got in zip(texts, ours):
        want = library.encode(text)
        same += got == want
        # Equal sums may be cut differently; no cut may be worse than the library's.
        total = lambda ids: sum(-100.0 if library.is_byte(i) else library.get_score(i) for i in ids)
        assert total(got) >= total(want) - 0.01 * (1 + len(text) / 100), text[:80]
        assert library.decode(got) == text
    assert same > 0.98 * len(texts)
    assert codec.decode(pa.array(ours, pa.list_(pa.int32()))).to_pylist() == texts


def test_trie_finds_every_key():
    keys = [b"a", b"ab", b"abc", b"b", b"\xff\x00", b"", b"bca"]
    data = b"abcab\xff\x00bca"
    at, length, number = DoubleArrayTrie(keys).matches(np.frombuffer(data, np.uint8), np.arange(len(data)),
                                                       len(data) - np.arange(len(data)))
    want = {(i, k) for i in range(len(data)) for k, key in enumerate(keys) if key and data.startswith(key, i)}
    assert {(a, n) for a, n in zip(at.tolist(), number.tolist())} == want
    assert all(len(keys[n]) == k for k, n in zip(length.tolist(), number.tolist()))


def test_round_trip_of_a_table(spark, unigram):
    texts = [None, "▁ x", *some_texts()[:200]]
    docs = spark.createDataFrame(list(enumerate(texts)), "pieces long, text string")
    rows = decode_pieces(encode_pieces(docs.repartition(3), unigram), unigram).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["document"]["pieces"]]
        assert r["decoded"] == (text or "").replace("▁", " ")
        assert r["lossless"] == (r["decoded"] == (text or ""))
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_pieces(empty, unigram).collect() == []


def test_broken_bytes_decode_as_replacements(unigram):
    codec = PieceCodec(unigram)
    ids = [[int(codec.byte_ids[0xE2])], None, []]
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == ["�", None, ""]


def test_merge_ranks_become_log_probabilities():
    got = np.exp(log_scores(np.array([-2.0, 0.0, -1e9, -1.0])))
    assert got == pytest.approx(np.array([1 / 3, 1, 1 / 4, 1 / 2]) / (1 + 1 / 2 + 1 / 3 + 1 / 4))
    known = np.array([-1.5, -3.0])
    assert log_scores(known) is known


def test_words_of_a_merged_vocabulary_stay_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "The international conference was held in Berlin"
    library, pieces = SentencePieceProcessor(model_file=path), PieceCodec(path).encode(pa.array([text])).to_pylist()[0]
    assert [library.id_to_piece(i) for i in pieces] == ["▁" + word for word in text.split()]
