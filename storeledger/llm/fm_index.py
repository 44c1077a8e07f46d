"""Repeated word passages, found with a compressed FM-index for each shard.

The index of a shard is the Burrows-Wheeler transform of its words in a wavelet
matrix of packed bits. All windows of the shard are searched backward at once; a
window stays in the search while its interval holds another place, so what is
unique leaves after a few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .passages import Found, Runs, anchor_runs, covered, keyed, original_key, repeated_spans, sliding_min, spans_of
from .text_arrays import find_words, ngram_hashes, order_pairs, text_slices

#: Words of the n-grams whose least hash anchors a window.
ANCHOR_WORDS = 6


class WaveletMatrix:
    """Rank queries on a sequence of integers, one packed bit row for each binary digit."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels = max(1, int(symbols - 1).bit_length())
        self.rows = []
        for level in reversed(range(self.levels)):
            bit = (values >> level & 1).astype(bool)
            packed = np.packbits(np.append(bit, np.zeros(64 + -len(bit) % 64, dtype=bool)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.rows.append((level, packed, counts, len(bit) - int(bit.sum())))
            values = np.concatenate([values[~bit], values[bit]])
        self.begin = self.descend(np.arange(symbols), np.zeros(symbols, dtype=np.int64))

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for level, packed, counts, zeros in self.rows:
            block = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(packed[block] & below)
            place = np.where(symbol >> level & 1, zeros + ones, place - ones)
        return place

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self.descend(symbol, place) - self.begin[symbol]


def sort_suffixes(values: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` values or more."""
    rank, reach, order = values.astype(np.int64), 1, np.zeros(0, dtype=np.int64)
    while reach < depth:
        follow = np.zeros(len(rank), dtype=np.int64)
        follow[:-reach] = rank[reach:] + 1
        order, new = order_pairs(rank, follow)
        rank[order] = np.cumsum(new) - 1
        reach *= 2
    return order


def repeated_windows(words: np.ndarray, offsets: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Places of windows that also start in a stretch with a smaller owner."""
    _, text = np.unique(words, return_inverse=True)
    stretch = np.repeat(np.arange(len(owner)), np.diff(offsets))
    # a zero ends every stretch
    joined = np.zeros(len(text) + len(owner), dtype=np.int64)
    at = np.arange(len(text)) + stretch
    joined[at] = text + 1
    symbols = int(joined.max(initial=0)) + 1
    order = sort_suffixes(joined, width)
    index = WaveletMatrix(joined[order - 1], symbols)
    smaller = np.concatenate([[0], np.cumsum(np.bincount(joined, minlength=symbols))])
    windows = np.flatnonzero(np.arange(len(text)) + width <= offsets[1:][stretch])
    last = joined[at[windows] + width - 1]
    low, high = smaller[last], smaller[last + 1]
    for back in range(width - 2, -1, -1):
        several = high - low > 1
        windows, low, high = windows[several], low[several], high[several]
        symbol = joined[at[windows] + back]
        low, high = smaller[symbol] + index.rank(symbol, low), smaller[symbol] + index.rank(symbol, high)
    several = high - low > 1
    windows, low, high = windows[several], low[several], high[several]
    if not len(windows):
        return windows
    owners = np.append(np.repeat(owner, np.diff(offsets) + 1)[order], np.iinfo(np.int64).max)
    begin, which = np.unique(low, return_inverse=True)
    end = np.zeros(len(begin), dtype=np.int64)
    end[which] = high
    least = np.minimum.reduceat(owners, np.stack([begin, end], axis=1).ravel())[::2]
    return windows[least[which] < owner[stretch[windows]]]


def remove_repeated_words(docs: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the passages of ``window`` words or more that an earlier document has.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined
    by one space. Earlier means a smaller key. All windows are judged on the input, so
    a chain of copies keeps its first. NULL texts have no words; rows with a NULL key
    stay whole; other columns are left out.
    """
    grams = window - ANCHOR_WORDS + 1

    def runs_of(raw: np.ndarray, offsets: np.ndarray, crowded: np.ndarray) -> Runs:
        words = find_words(raw, offsets)
        least = sliding_min(ngram_hashes(words.hashes, ANCHOR_WORDS), grams)
        inside = np.flatnonzero(words.row[:len(least)] == words.row[window - 1:len(least) + window - 1])
        row, least = words.row[inside], least[inside]
        first, last = anchor_runs(least, row, crowded)
        begin = inside[first]
        return row[first], least[first], begin - words.first[row[first]], words.start[begin], words.end[inside[last] + window - 1]

    def index_shard(raw: np.ndarray, offsets: np.ndarray, owner: np.ndarray) -> Found:
        words = find_words(raw, offsets)
        return spans_of(repeated_windows(words.hashes, words.first, owner, window), window, words.first)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, total, removed, kept = batch.column(2), [], [], []
            for first, raw, offsets in text_slices(batch.column(1)):
                words = find_words(raw, offsets)
                data = raw.tobytes()
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    gone = covered(spans[first + i], b - a)
                    left = np.flatnonzero(~gone) + a
                    total.append(b - a)
                    removed.append(b - a - len(left))
                    kept.append(b" ".join([data[s:e] for s, e in zip(words.start[left].tolist(), words.end[left].tolist())]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc", "n_words", "n_removed", "kept"])

    found = repeated_spans(docs, runs_of, index_shard, window, key, text).hint("shuffle_hash")
    return (keyed(docs, key, text).join(found, "doc", "left")
            .mapInArrow(keep, "doc long, n_words long, n_removed long, kept string")
            .select(original_key().alias(key), "n_words", "n_removed", "kept"))
