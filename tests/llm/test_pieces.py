"""Piece encoding: exact round trips, and N-best lists against a full enumeration."""

from __future__ import annotations

import os

import pytest

from storeledger.llm.pieces import Encoder, Vocabulary, decode_pieces, encode_pieces, encode_slice
from storeledger.llm.text_arrays import text_slices

from .texts import ODD, SCHEMA, made_up_docs

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a SentencePiece vocabulary")


def enumerate_scores(vocabulary, word):
    if not word:
        return [0.0]
    return sorted((score + rest for end in range(1, len(word) + 1) if word[:end] in vocabulary.pieces
                   for score in [vocabulary.pieces[word[:end]][0]] for rest in enumerate_scores(vocabulary, word[end:])), reverse=True)


def test_best_segmentations():
    import pyarrow as pa
    vocabulary = Vocabulary(MODEL)
    for word in ["the", "nation", "another", "xqz", "aaaaaaa"]:
        want = enumerate_scores(vocabulary, f" {word}".encode())[:4]
        (_, raw, offsets), = text_slices(pa.array([word]))
        (_, score, others), = encode_slice(Encoder(vocabulary), raw, offsets, 4)
        assert [score, *(s for s, _ in others)] == pytest.approx(want)


def test_round_trip(spark):
    rows = made_up_docs(2) + [(9000 + i, t, None, None, None) for i, t in enumerate([*ODD, "▁ literal ▁", "a\n\n b  c "])]
    encoded = encode_pieces(spark.createDataFrame(rows, SCHEMA), MODEL, verify=True)
    got = {r["doc_id"]: r for r in decode_pieces(encoded, MODEL).collect()}
    for doc, text, *_ in rows:
        assert got[doc]["decoded"] == text
        assert got[doc]["restored"] == (None if text is None else True)
        assert got[doc]["n_tokens"] == (None if text is None else len(got[doc]["token_ids"]))
    assert encode_pieces(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
