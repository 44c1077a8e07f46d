"""Vectorised views of Arrow text columns: bytes, words and hashed word n-grams.

A word is a maximal run of characters other than the space and U+0009 to U+000D.
Texts are handled in slices of bounded size, so the memory of a task does not
depend on the number of rows in an Arrow batch. NULL texts read as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODE = _BYTE_CODE[_FOLD]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def ragged(offsets: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the elements of the picked lists, one list after another, and their new offsets."""
    size = np.diff(offsets)[pick]
    out = np.concatenate([[0], np.cumsum(size)])
    return np.arange(out[-1]) + np.repeat(offsets[:-1][pick] - out[:-1], size), out


def order_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of pairs of non-negative integers, and whether each ordered pair differs from the one before."""
    if not len(high):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
    place, right = int(len(high) - 1).bit_length(), int(low.max()).bit_length()
    if int(high.max()).bit_length() + right + place <= 63:  # sorting packed values is much faster than sorting their places
        packed = np.sort(high << (right + place) | low << place | np.arange(len(high)))
        order, key = packed & ((1 << place) - 1), packed >> place
        return order, np.concatenate([[True], key[1:] != key[:-1]])
    order = np.lexsort((low, high))
    return order, np.concatenate([[True], (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets) for runs of rows of at most ``limit`` bytes.

    A single longer text forms a slice of its own.
    """
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, raw[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a slice: hash, byte range, row within the slice; ``first`` has each row's first word."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 1 to ``length`` of the hash step, and powers 0 to ``length`` - 1 of its inverse."""
    back = np.full(length, _STEP_BACK, dtype=np.uint64)
    back[0] = 1
    return np.cumprod(np.full(length, _STEP, dtype=np.uint64)), np.cumprod(back)


@lru_cache(maxsize=1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    """Those for a slice of usual size."""
    return _powers(SLICE_BYTES)


def find_words(raw: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Split a slice into words; ``fold_case`` lower-cases A to Z before hashing."""
    rows = len(offsets) - 1
    if not len(raw):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.zeros(rows + 1, dtype=np.int64))
    inside = ~_SEPARATOR[raw]
    edge = np.empty(len(raw) + 1, dtype=bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edges = np.flatnonzero(edge)
    # where rows touch without a separator, one word ends and another starts
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(raw))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    start, end = edges[::2], edges[1::2]
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(rows), np.diff(first))
    # a word's hash is a difference of running sums, moved back to the start of the slice
    forth, back = _powers(len(raw)) if len(raw) > SLICE_BYTES else _slice_powers()
    codes = (_FOLDED_CODE if fold_case else _BYTE_CODE)[raw]
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(codes * forth[:len(raw)], out=total[1:])
    hashes = (total[end] - total[start]) * back[start]
    return Words(mix(hashes + (end - start).astype(np.uint64)), start, end, row, first)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of every ``size`` neighbours; the caller masks those that cross rows."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = (out ^ (out >> np.uint64(31))) * _STEP + hashes[k:n + k]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for the many short arrays here much faster than ``np.unique``."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``size``-word shingles.

    A row of fewer words has one element, its whole word sequence; a row without
    words has none.
    """
    words = find_words(raw, offsets, fold_case=True)
    grams = ngram_hashes(words.hashes, size)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            out.append(distinct(grams[a:b - size + 1]))
        elif b > a:
            whole = ngram_hashes(words.hashes[a:b], int(b - a))
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
