"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates
from storeledger.llm.components import connected_components
from storeledger.llm.ngram_join import join_block, keep_first, link_documents

from .texts import SCHEMA, made_up_docs


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def expected(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    component = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y) and component[a] < component[b]:
                    component[b], changed = component[a], True
    return {d: (len(s), component[d]) for d, s in sets.items()}


@pytest.mark.parametrize("seed,n", [(1, 60), (5, 150)])
def test_components(spark, seed, n):
    rows = made_up_docs(seed, n)
    want = expected(rows)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == want
    assert len({c for _, c in want.values()}) < n - 5


def test_large_block_is_joined_in_parts(spark, monkeypatch):
    from storeledger.llm import ngram_join
    monkeypatch.setattr(ngram_join, "PART_ELEMENTS", 400)
    rows = made_up_docs(7, 100)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected(rows)


def least_reached(linked):
    """The first row that each row of a link matrix reaches."""
    component = np.arange(len(linked))
    while (least := np.where(linked, component, len(linked)).min(axis=1).clip(max=component)).tolist() != component.tolist():
        component = least
    return component


def test_large_group_of_near_copies():
    """Thousands of versions of one text, about half of them near enough to link, take seconds."""
    rng = np.random.default_rng(3)
    n, length = 4000, 300
    kept = rng.random((n, length)) > rng.uniform(0.01, 0.15, (n, 1))
    sets = [np.flatnonzero(k) * 7919 for k in kept]
    sizes = np.full(n, length)
    begin = time.process_time()
    a, b = join_block(sets, sizes, 80)
    assert time.process_time() - begin < 60
    overlap = kept.astype(np.float32) @ kept.T.astype(np.float32)
    linked = overlap * 180 >= 80 * 2 * length
    assert linked[a, b].all()
    component = least_reached(linked)
    joined = np.arange(n)
    while (joined[a] != joined[b]).any():
        np.minimum.at(joined, b, joined[a])
        np.minimum.at(joined, a, joined[b])
    assert joined.tolist() == component.tolist()
    assert 1000 < np.bincount(component).max() < n - 100


def test_corpus_with_a_large_group_of_near_copies(spark):
    """The stage that drops near copies keeps the first of each group, and takes seconds for thousands."""
    rng = np.random.default_rng(4)
    n, length = 3000, 304
    changed = rng.random((n, length)) < rng.uniform(0.002, 0.04, (n, 1))
    rows = [(i, " ".join(f"new{i}x{k}" if c else f"word{k}" for k, c in enumerate(own)), None, None, None) for i, own in enumerate(changed.tolist())]
    begin = time.monotonic()
    got = {r["doc_id"] for r in drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    assert time.monotonic() - begin < 120
    whole = ~np.lib.stride_tricks.sliding_window_view(changed, 5, axis=1).any(axis=2)
    overlap = whole.astype(np.float32) @ whole.T.astype(np.float32)
    component = least_reached(overlap * 180 >= 80 * 2 * (length - 4))
    assert got == set(component.tolist()) and 100 < len(got) < n - 500


def test_keep_first_and_odd_tables(spark):
    assert link_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    text = "one and the same text of several words"
    rows = [(3, text, None, None, None), (2, text.upper(), None, None, None), (None, text, None, None, None), (4, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r["doc_id"] or 0 for r in keep_first(docs).collect()) == [0, 2, 4]


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
