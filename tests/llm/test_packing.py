"""Packed sequences against the tokenizer run on whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storeledger.llm.packing import WordTokenizer, pack_documents, pack_lengths

from .texts import SCHEMA, made_up_docs

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_sequences(length, pieces, window):
    """Every token in one piece, every sequence gapless and full or a power of two."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for doc, start, size, sequence, offset in pieces:
        docs[doc].append((start, size))
        sequences[sequence].append((offset, size))
    for parts, ends in ((docs, None), (sequences, window)):
        for name, own in parts.items():
            at = 0
            for start, size in sorted(own):
                assert start == at and size > 0
                at += size
            assert at == length[name] if ends is None else at == window or (at < window and at & (at - 1) == 0)
    assert set(docs) == {i for i, n in enumerate(length) if n}


def test_lengths():
    rng = np.random.default_rng(3)
    for lengths in ([], [1], [64], [63], [32, 32], [700] * 50, rng.integers(1, 200, 500), np.minimum(rng.pareto(1, 3000) * 9 + 1, 5000).astype(int)):
        lengths = np.array(lengths, dtype=np.int64)
        check_sequences(lengths, pack_lengths(lengths, 64).tolist(), 64)


def test_most_documents_stay_whole():
    lengths = np.random.default_rng(1).integers(1, 256, 20_000)
    cut = [doc for doc, n in Counter(pack_lengths(lengths, 256)[:, 0].tolist()).items() if n > 1]
    assert len(cut) < 0.05 * len(lengths)


def test_ids_of_words():
    texts = ["Don't  stop\n<|endoftext|>x y", "", "é ́a ÀÉ 漢字 🙂🙂 12345", " a\x0bb\x85c ", "x" * 3000]
    plain = Tokenizer.from_file(WORDS)
    words = WordTokenizer(WORDS)
    for _ in range(2):  # from new and from remembered words
        ids, at = words.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    with pytest.raises(ValueError):
        WordTokenizer(os.path.join(os.path.dirname(WORDS), "byte_bpe_50k.json"))


def test_a_word_is_encoded_once_in_any_case():
    words = WordTokenizer(WORDS)
    words.encode(pa.array(["Stone stone, STONE. (stone", "stone! stone."]))
    assert set(words.places) == {"stone", ",", ".", "!", "(stone"}
    texts = ["<|EndOfText|>. x<|endoftext|>, <|STARTOFTEXT|>", "H\u0331. h\u0331 T\u0308, I\u0307! \u0130. \u00c9t\u00e9; e\u0301.", "dogs' don't. DON'T' x's's. a-b.- 'S. s'", "12. a1.. \u6f22. \u2167. a.\u0338 =\u0338", "A.B.c.'s"]
    plain = Tokenizer.from_file(WORDS)
    ids, at = words.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_documents(spark):
    rows = made_up_docs(4, 80)
    docs = spark.createDataFrame(rows + rows[:3] + [(None, "no id", None, None, 5)], SCHEMA).selectExpr("*", "1 as start", "2 as key")
    plain = Tokenizer.from_file(WORDS)
    ids = {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows + [(None, "no id")]}
    for block in (50, 8_000_000):
        got = pack_documents(docs, WORDS, window=32, block=block).collect()
        assert all(np.frombuffer(r["ids"], "<u4").tolist() == ids[r["doc_id"]][r["start"]:r["start"] + r["length"]] for r in got)
        assert {r["doc_id"]: r["doc_tokens"] for r in got} == {k: len(v) for k, v in ids.items()}
        once = [r for r in got if r["doc_id"] not in {x[0] for x in rows[:3]}]
        assert sum(r["length"] for r in once) == sum(len(v) for k, v in ids.items() if k not in {x[0] for x in rows[:3]})
        filled = defaultdict(list)
        for r in got:
            filled[r["sequence_id"]].append((r["offset"], r["length"]))
        for own in filled.values():
            total = sum(n for _, n in own)
            assert sorted(o for o, _ in own) == np.cumsum([0, *[n for _, n in sorted(own)]])[:-1].tolist()
            assert total == 32 or total & (total - 1) == 0 < total < 32
    assert pack_documents(docs.limit(0), WORDS).collect() == []
