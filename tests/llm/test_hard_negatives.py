"""Mined negatives against a comparison of all rows."""

from __future__ import annotations

import math
import random

import numpy as np

from storeledger.llm import hard_negatives
from storeledger.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, size int"


def made_up_vectors(seed, n, size, spread):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rng.randrange(4)
        vector = [float(np.float32(c + rng.gauss(0, spread))) for c in centres[rng.choice([label, rng.randrange(4)])]]
        rows.append((i * 3 - 50, vector, label, "x", 1))
    for i in range(0, n, 9):  # ties
        rows[i] = (rows[i][0], rows[0][1], *rows[i][2:])
    return rows


def plain(rows, is_anchor, k=5, n=3):
    usable = [(i, np.array([math.floor(256 * x) for x in v], dtype=object), label) for i, v, label, *_ in rows
              if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, v, label in usable:
        if is_anchor(a):
            scored = sorted((-int(sum(v * w)), i, other) for i, w, other in usable if i != a and len(w) == len(v))
            for p, positive, _ in [s for s in scored if s[2] == label][:k]:
                hits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
                out |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(hits[:n], 1)}
    return out


def test_against_all_rows(spark, monkeypatch):
    odd = [(10_001, None, 1, "", 0), (10_002, [1.0, None, 0.0], 1, "", 0), (10_003, [math.nan, 1.0, 0.0], 1, "", 0), (10_004, [math.inf, 1.0, 0.0], 1, "", 0),
           (10_005, [1.0, 1.0], 1, "", 0), (10_010, [1.0, 2.0], 1, "", 0), (10_015, [1.0, 1.0], 2, "", 0), (None, [1.0, 1.0, 1.0], 1, "", 0),
           (10_020, [0.0, 0.0, 0.0], 1, "", 0), (10_025, [], 1, "", 0), (10_030, [], 1, "", 0), (10_035, [], 2, "", 0), (10_040, [1.0, 1.0, 1.0], None, "", 0)]
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 40)
    for rows in (made_up_vectors(1, 300, 3, 0.3) + odd, made_up_vectors(2, 200, 20, 1.0)):
        for anchors in (hard_negatives.BLOCK_ANCHORS, 7):
            monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors)
            docs = spark.createDataFrame(rows + rows[:20], SCHEMA)
            got = mine_hard_negatives(docs, lambda i: i % 5 == 0).collect()
            assert len(got) == len({tuple(r) for r in got})
            assert {tuple(r) for r in got} == plain(rows, lambda i: i % 5 == 0)
    assert mine_hard_negatives(docs.limit(0), lambda i: i % 5 == 0).collect() == []


def test_stops_early():
    rng = np.random.default_rng(0)
    vectors = np.concatenate([rng.normal(0, 1, (5000, 8)), rng.normal(20, 1, (50, 8))])
    lists, anchor = SortedLists(vectors), np.full(8, 20.0)
    nearest = np.argsort(-(vectors @ anchor))[:3].tolist()
    unread = np.setdiff1d(np.arange(5000), lists.order[-500:])
    lists.vectors = vectors.copy()
    lists.vectors[unread] = 1e6  # would win if it were scored
    ((at, _),) = lists.search(anchor, np.ones(len(vectors), dtype=bool), np.array([[-np.inf, np.inf]]), 3)
    assert len(unread) > 1000 and at.tolist() == nearest
