"""Hashed words and word n-grams of text slices."""

from __future__ import annotations

import re
import time

import numpy as np
import pyarrow as pa

from storeledger.llm.text_arrays import SLICE_BYTES, find_words, shingle_sets, text_slices

from .texts import made_up_docs


def test_words_against_a_pattern():
    """Places of the words, and one hash for each word wherever it stands; rows may touch without a separator."""
    texts = ["", "ab", "cd ab", None, "é\tab", " ", "Ab " * (SLICE_BYTES // 2), "ab", *(r[1] for r in made_up_docs(2, 80))]
    hashes: dict[bytes, set] = {}
    for first, raw, offsets in text_slices(pa.array(texts, pa.string())):
        words = find_words(raw, offsets, fold_case=True)
        found = [raw[a:b].tobytes().lower() for a, b in zip(words.start, words.end)]
        rows = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) for t in texts[first:first + len(offsets) - 1]]
        assert found == [w for row in rows for w in row]
        assert np.diff(words.first).tolist() == [len(row) for row in rows] == np.bincount(words.row, minlength=len(rows)).tolist()
        for word, h in zip(found, words.hashes.tolist()):
            hashes.setdefault(word, set()).add(h)
    assert all(len(h) == 1 for h in hashes.values())
    assert len(set.union(*hashes.values())) == len(hashes)


def test_sets_of_many_short_texts_are_cheap():
    """Building the sets takes a small multiple of the time that sorting their n-grams takes."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 300)) for _ in range(3000)]
    slices = list(text_slices(pa.array(texts)))
    grams = rng.integers(0, 2**63, (len(texts), 296))

    def least(work):
        taken = []
        for _ in range(5):
            begin = time.process_time()
            work()
            taken.append(time.process_time() - begin)
        return min(taken)

    building = least(lambda: [shingle_sets(raw, offsets, 5) for _, raw, offsets in slices])
    sorting = least(lambda: [np.sort(g) for g in grams])
    assert building < 14 * sorting, (building, sorting)
