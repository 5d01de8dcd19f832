"""Piece encoding against the sentencepiece library, and round trips."""

import hashlib
import random

import pytest
import sentencepiece

from ledgerlake.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    alphabet = "aaeehinrstt    .,-!01é日\n\tßÜЖ"
    odd = [None, "", " ", "   a  b ", "\n\n", "\x00", "<s> <0x41>", "▁x ▁", "😀é", "a" * 30_000, "ab" * 9_000, "﻿x​"]
    return odd + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 80))) for _ in range(3000)]


def test_ids_and_decoded_texts_equal_the_library(model, library, texts):
    encoder = pieces.PieceEncoder(model)
    for text in texts:
        ids = library.encode(text or "")
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == library.decode(ids)
        assert encoder.encode_text(text)[1:] == (len(ids), library.decode(ids))


def test_joined_pieces_equal_the_library(model, library):
    encoder, rng = pieces.PieceEncoder(model), random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice(encoder.pieces[259:]) for _ in range(rng.randrange(1, 7))).replace("▁", " ")
        assert encoder.encode(text) == library.encode(text)


def test_forgetting_parts_changes_nothing(model, library, texts, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_PARTS", 8)
    encoder = pieces.PieceEncoder(model)
    for text in texts[:300]:
        assert encoder.encode(text) == library.encode(text or "")


def test_frames_encode_and_decode_whole_texts(spark, model, library, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS piece_ids")
    encoded = pieces.encode_pieces(docs, model)
    assert encoded.columns == ["doc_id", "text", "piece_ids"]
    assert all(r.piece_ids == library.encode(r.text or "") for r in encoded.collect())
    decoded = pieces.decode_pieces(encoded, model)
    assert decoded.where("piece_ids != replace(coalesce(text, ''), '▁', ' ') OR piece_ids IS NULL").count() == 0
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in pieces.encoding_digests(docs, model).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert r[1:] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert pieces.encoding_digests(docs.limit(0), model).count() == 0
