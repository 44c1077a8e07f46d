"""Repeated passages against a direct search for every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from storeledger.llm import passages, prefix_free
from storeledger.llm.fm_index import remove_repeated_words
from storeledger.llm.prefix_free import promising_stretches, remove_repeated_bytes

from .texts import SCHEMA, made_up_docs


def expected(units: dict[int, list], width: int) -> dict[int, list[bool]]:
    first: dict = {}
    for doc, own in units.items():
        for i in range(len(own) - width + 1):
            window = tuple(own[i:i + width])
            first[window] = min(doc, first.get(window, doc))
    gone = {}
    for doc, own in units.items():
        marks = [False] * len(own)
        for i in range(len(own) - width + 1):
            if first[tuple(own[i:i + width])] < doc:
                marks[i:i + width] = [True] * width
        gone[doc] = marks
    return gone


@pytest.mark.parametrize("seed", [1, 2])
def test_words(spark, seed):
    rows = made_up_docs(seed)
    units = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", r[1] or "") for r in rows}
    gone = expected(units, 13)
    got = {r["doc_id"]: r for r in remove_repeated_words(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got.keys() == units.keys()
    assert any(any(m) for m in gone.values())
    for doc, own in units.items():
        kept = [w for w, g in zip(own, gone[doc]) if not g]
        assert (got[doc]["n_words"], got[doc]["n_removed"], got[doc]["kept"]) == (len(own), len(own) - len(kept), " ".join(kept)), doc


@pytest.mark.parametrize("seed", [3, 4])
def test_bytes(spark, seed):
    rows = made_up_docs(seed)
    units = {r[0]: list((r[1] or "").encode()) for r in rows}
    gone = expected(units, 50)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got.keys() == units.keys()
    for doc, own in units.items():
        marks = gone[doc]
        assert bytes(got[doc]["kept"]) == bytes(b for b, g in zip(own, marks) if not g), doc
        assert got[doc]["n_removed"] == sum(marks) and got[doc]["n_bytes"] == len(own)
        assert got[doc]["n_spans"] == sum(g and not (i and marks[i - 1]) for i, g in enumerate(marks))


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_table_and_missing_key(spark, remove):
    assert remove(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "again and again " * 20
    got = remove(spark.createDataFrame([(None, text, None, None, None), (1, text, None, None, None)], SCHEMA)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {None: 0, 1: 0}


@pytest.mark.parametrize("remove, width", [(remove_repeated_words, 13), (remove_repeated_bytes, 50)])
def test_crowded_anchors(spark, monkeypatch, remove, width):
    monkeypatch.setattr(passages, "CROWDED", 2)
    rows = made_up_docs(5)
    split = (lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)) if remove is remove_repeated_words else (lambda t: list(t.encode()))
    gone = expected({r[0]: split(r[1] or "") for r in rows}, width)
    got = remove(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {doc: sum(marks) for doc, marks in gone.items()}


def test_passage_in_very_many_documents(spark, monkeypatch):
    whole, limit = passages.repeated_spans, 2 * passages.SHARD_BYTES

    def watched(docs, runs_of, index_shard, *rest):
        def bounded(raw, offsets, owner):
            assert len(raw) <= limit
            return index_shard(raw, offsets, owner)
        return whole(docs, runs_of, bounded, *rest)

    monkeypatch.setattr(prefix_free, "repeated_spans", watched)
    rng = random.Random(7)
    passage = "a passage that all of these documents have in common, word by word"
    rows = [(i, f"{rng.getrandbits(100):030x}{passage}{rng.getrandbits(100):030x}", None, None, None) for i in range(60_000)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_removed").collect()
    gone = expected({r[0]: r[1] for r in rows}, 50)
    assert {r["doc_id"]: r["n_removed"] for r in got} == {doc: sum(marks) for doc, marks in gone.items()}


def test_only_stretches_that_may_repeat_are_sorted():
    """Sharing a short string is not enough; sharing a window, even its last place, is."""
    rng = np.random.default_rng(11)
    letters = [rng.integers(97, 123, 80, dtype=np.uint8) for _ in range(400)]
    for body in letters:
        body[30:50] = letters[0][30:50]
    letters[7][30:] = letters[3][30:]
    letters[9][:50] = letters[5][30:]
    letters[12][:49], letters[12][49] = letters[11][:49], 65
    raw, offsets = np.concatenate(letters), np.arange(401) * 80
    picked = promising_stretches(raw, offsets, 50)
    windows = {}
    for i, body in enumerate(letters):
        for at in range(31):
            windows.setdefault(body[at:at + 50].tobytes(), set()).add(i)
    repeated = set().union(*(w for w in windows.values() if len(w) > 1))
    assert repeated == {3, 5, 7, 9} and repeated <= set(picked.tolist()) and len(picked) < 10
