"""The piece encoder against the SentencePiece library, on made-up texts and random ids."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from grouprisk.llm.jobs import PIECE_MODEL
from grouprisk.llm.piece_encoding import decode_ids, encode_texts, load_model

PARTS = ["a", " ", "  ", "the", "ing", "▁", "日本", "é", "\n", "\t", "==", "    ", "12", "<0x41>", "</s>", "😀", "\x00", "aaaa", "ers"]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    sentencepiece = pytest.importorskip("sentencepiece")
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def odd_texts() -> list[str]:
    """Made-up texts of odd parts, long runs without a blank, and texts of random pieces."""
    rng = random.Random(3)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(3000)]
    return ["", " ", "a" * 5000, "的" * 3000, " " * 500, "the cat " * 3000, *mixed]


def test_ids_are_those_of_the_library(model_path, library):
    model = load_model(model_path)
    pieces, rng = list(model.scores), random.Random(4)
    texts = odd_texts() + ["".join(rng.choices(pieces, k=6)).replace("▁", " ") for _ in range(3000)]
    ids, bounds = model.encode(texts)
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode(text), text


def test_decoded_text_is_that_of_the_library(model_path, library):
    model, rng = load_model(model_path), random.Random(5)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259), 0, 1, 2]) for _ in range(rng.randrange(12))]
        assert model.decode(np.array(ids, np.int64)) == library.decode(ids), ids


def test_words_cut_between_parts_keep_their_ids(model_path, library, monkeypatch):
    monkeypatch.setattr("grouprisk.llm.piece_encoding.PART_CHARS", 7)
    texts = odd_texts()[5:500]
    ids, bounds = load_model(model_path).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == library.encode(texts)


def test_tables_round_trip(spark, model_path, library):
    texts = [None, "", "  two  blanks ", "same", "same", "日本語\n", "x" * 3000]
    rows = [(k if k else None, text, "clash") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in decode_ids(encode_texts(docs, model_path), model_path).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        row = found[k if k else None]
        assert (row.ids, row.text) == (library.encode(text or ""), text or "")
    assert encode_texts(docs.limit(0), model_path).count() == 0


def test_query_gives_digests_of_ids_and_text(spark, sf0001, model_path, library):
    from grouprisk.llm.jobs import documents, encode_documents

    texts = {r.doc_id: r.text or "" for r in documents(spark, sf0001).collect()}
    rows = encode_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
