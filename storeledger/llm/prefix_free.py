"""Repeated byte passages, found with suffix order from prefix-free parsing.

The text of a shard is cut into phrases wherever a rolling hash triggers; a phrase
runs on over the trigger that ends it, so no phrase suffix is a prefix of another.
Repetitive text has few distinct phrases. Only their dictionary and the sequence of
phrases are sorted; a place in the text is then ordered by the phrase suffix it starts
with and by the phrases that follow. Equal passages are neighbours in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .passages import Found, Runs, anchor_runs, covered, keyed, original_key, repeated_spans, sliding_min, spans_of
from .text_arrays import mix, order_pairs, ragged, text_slices

#: Bytes of the n-grams whose least hash anchors a window.
ANCHOR_BYTES = 16
TRIGGER_BYTES, TRIGGER_EVERY = 8, 16
_STEP = 0x9E3779B97F4A7C15


def rolling_hash(raw: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` neighbouring bytes; ``width`` is a power of two."""
    h, reach, factor = raw.astype(np.uint64) + np.uint64(1), 1, _STEP
    while reach < width:
        h = h[:-reach] * np.uint64(factor) + h[reach:] if len(h) > reach else h[:0]
        factor, reach = factor * factor % 2**64, reach * 2
    return mix(h)


def ranks(values: np.ndarray, ends: np.ndarray, depth: int, reach: int = 1) -> np.ndarray:
    """Rank of every place by the next ``depth`` values or more, not reading past its end; equals share a rank.

    Each of ``values`` stands for ``reach`` values from its place on.
    """
    rank = np.empty(len(values), dtype=np.int64)
    order, new = order_pairs(values.astype(np.int64), np.zeros(len(values), dtype=np.int64))
    rank[order] = np.cumsum(new)
    while reach < depth:
        follow = np.zeros(len(rank), dtype=np.int64)
        follow[:-reach] = rank[reach:]
        follow[np.arange(len(rank)) + reach >= ends] = 0
        order, new = order_pairs(rank, follow)
        rank[order] = np.cumsum(new)
        reach *= 2
    return rank


def first_four(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Four bytes from every place on as one number, less where the end comes first."""
    out, places = np.zeros(len(raw), dtype=np.int64), np.arange(len(raw))
    padded = np.append(raw, np.zeros(4, dtype=np.uint8)).astype(np.int64) + 1
    for k in range(4):
        out = out << 9 | np.where(places + k < ends, padded[k:k + len(raw)], 0)
    return out


def promising_stretches(raw: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Stretches that may share a ``width``-byte window: its first and its last bytes, more than half of it, occur twice.

    No stretch with a repeated window is left out; which windows repeat is up to the suffix order.
    """
    part = 1 << (width.bit_length() - 1)
    hashes = rolling_hash(raw, part)
    place = np.uint64(len(hashes).bit_length())
    packed = np.sort(hashes >> place << place | np.arange(len(hashes), dtype=np.uint64))
    same = np.flatnonzero(packed[1:] >> place == packed[:-1] >> place)
    order = packed & ((np.uint64(1) << place) - np.uint64(1))
    twice = np.zeros(len(hashes), dtype=bool)
    twice[order[same]] = twice[order[same + 1]] = True
    windows = np.flatnonzero(twice[:len(twice) - width + part] & twice[width - part:])
    return np.unique(np.searchsorted(offsets, windows, side="right") - 1)


def repeated_windows(raw: np.ndarray, offsets: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Places of ``width``-byte windows that also start in a stretch with a smaller owner."""
    size = np.diff(offsets)
    stretch = np.repeat(np.arange(len(owner)), size)
    ends = offsets[1:][stretch]
    triggers = np.flatnonzero(rolling_hash(raw, TRIGGER_BYTES) % np.uint64(TRIGGER_EVERY) == 0)
    triggers = triggers[triggers + TRIGGER_BYTES <= ends[triggers]]
    begin = np.union1d(offsets[:-1], triggers)
    # phrases: content with the closing trigger; the last of a stretch ends with it
    last_of = ends[begin]
    follows = np.append(begin[1:], len(raw))
    final = follows >= last_of
    stop = np.where(final, last_of, np.minimum(follows + TRIGGER_BYTES, last_of))
    length = stop - begin
    power = np.cumprod(np.full(int(length.max()), _STEP, dtype=np.uint64))
    take, at = ragged(np.stack([begin, stop], axis=1).ravel(), 2 * np.arange(len(begin)))
    code = mix(raw[take].astype(np.uint64) + np.uint64(1))
    content = np.add.reduceat(code * power[np.arange(len(take)) - np.repeat(at[:-1], length)], at[:-1])
    _, sample, phrase = np.unique(mix(content) + final, return_index=True, return_inverse=True)
    # dictionary: every distinct phrase once
    take, entry = ragged(np.stack([begin, stop], axis=1).ravel(), 2 * sample)
    entry_ends = np.repeat(entry[1:], np.diff(entry))
    suffix = ranks(first_four(raw[take], entry_ends), entry_ends, width, reach=4)
    # parse: ranks of the phrase sequence within its stretch
    first = np.searchsorted(begin, offsets)
    parse = ranks(suffix[entry[phrase]], np.repeat(first[1:], np.diff(first)), width)
    # order of the text
    windows = np.flatnonzero(np.arange(len(raw)) + width <= ends)
    if not len(windows):
        return windows
    inside = np.searchsorted(begin, windows, side="right") - 1
    after = np.where(final[inside], 0, np.append(parse, 0)[inside + 1])
    order, _ = order_pairs(suffix[entry[phrase[inside]] + windows - begin[inside]], after)
    windows = windows[order]
    eight = np.ndarray(len(raw) - 7, dtype="<u8", buffer=raw.tobytes(), strides=(1,))
    equal = np.ones(len(windows) - 1, dtype=bool)
    for skip in [*range(0, width - 7, 8), width - 8]:
        value = eight[windows + skip]
        equal &= value[1:] == value[:-1]
    group = np.flatnonzero(np.concatenate([[True], ~equal]))
    own = owner[stretch[windows]]
    least = np.repeat(np.minimum.reduceat(own, group), np.diff(np.append(group, len(windows))))
    return np.sort(windows[least < own])


def remove_repeated_bytes(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the byte passages of ``window`` bytes or more that an earlier document has.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``,
    the remaining UTF-8 bytes; a cut may fall within a character. Earlier means a
    smaller key, and all windows are judged on the input. NULL texts are empty; rows
    with a NULL key stay whole; other columns are left out.
    """
    grams = window - ANCHOR_BYTES + 1

    def runs_of(raw: np.ndarray, offsets: np.ndarray, crowded: np.ndarray) -> Runs:
        least = sliding_min(rolling_hash(raw, ANCHOR_BYTES), grams)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        inside = np.flatnonzero(row[:len(least)] == row[window - 1:len(least) + window - 1])
        row, least = row[inside], least[inside]
        first, last = anchor_runs(least, row, crowded)
        begin = inside[first]
        return row[first], least[first], begin - offsets[row[first]], begin, inside[last] + window

    def index_shard(raw: np.ndarray, offsets: np.ndarray, owner: np.ndarray) -> Found:
        picked = promising_stretches(raw, offsets, window)
        if not len(picked):
            return spans_of(picked, window, offsets)
        take, own = ragged(offsets, picked)
        return spans_of(take[repeated_windows(raw[take], own, owner[picked], window)], window, offsets)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, total, removed, runs, kept = batch.column(2), [], [], [], []
            for first, raw, offsets in text_slices(batch.column(1)):
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    gone = covered(spans[first + i], b - a)
                    total.append(b - a)
                    removed.append(int(gone.sum()))
                    runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                    kept.append(raw[a:b][~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    found = repeated_spans(docs, runs_of, index_shard, window, key, text).hint("shuffle_hash")
    return (keyed(docs, key, text).join(found, "doc", "left")
            .mapInArrow(keep, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
            .select(original_key().alias(key), "n_bytes", "n_removed", "n_spans", "kept"))
