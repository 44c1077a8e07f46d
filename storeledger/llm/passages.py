"""Finding passages that documents share, shard by shard.

A window is a run of consecutive units (words or bytes) of one document. Every window
is represented by its anchor, the least hash among the short n-grams within it. Equal
windows have equal anchors, so it is enough to compare windows with the same anchor:

1. anchors found in one document only are set aside (most are);
2. the stretches around the other anchors are dealt to shards by anchor; where very
   many stretches have one anchor, their single windows are dealt by content;
3. each shard is indexed as a whole and tells which windows also start in a document
   with a smaller id;
4. the spans so covered return to their documents.

The work grows with the text and what is shared, never with pairs of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared_keys import shared_keys
from .steps import finish_step, release_shuffles
from .text_arrays import ragged, text_slices

#: Bytes of distinct stretches that are indexed at once; more only if one anchor has more.
SHARD_BYTES = 3 << 19
#: Stretches with one anchor from which on their windows are dealt one by one; twice as many never stay together.
CROWDED = 1 << 14
#: Length of a body that is no text but the end of a span; windows are longer.
SPAN_BYTES = 8
_NO_KEY = np.iinfo(np.int64).min + 1

#: (row, anchor, first unit, first byte, end byte) of the runs of windows with one anchor.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
#: Units of each stretch; then (stretch, start, end) of the covered spans, by stretch.
Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:]) if len(values) > reach else values[:0]
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values[:0] if rest else values


def anchor_runs(least: np.ndarray, row: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of every run with one anchor in one row; windows with a crowded anchor stand alone."""
    if not len(least):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (row[1:] != row[:-1])]))
    if len(crowded):
        alone = np.repeat(np.isin(upper_half(least[first]), crowded), np.diff(np.append(first, len(least))))
        alone[first] = True
        first = np.flatnonzero(alone)
    return first, np.append(first[1:], len(least)) - 1


def upper_half(anchor: np.ndarray) -> np.ndarray:
    return (anchor >> np.uint64(32)).astype(np.uint32)


def crowded_anchors(shared: DataFrame) -> np.ndarray:
    """Anchors (upper halves, sorted) of at least ``CROWDED`` stretches; none with twice as many is missed."""
    least = max(1, CROWDED // max(1, shared.rdd.getNumPartitions()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint32) for batch in batches]
        if keys:
            anchor, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[n >= least].astype(np.int64)), pa.array(n[n >= least])], ["anchor", "n"])

    counts = shared.select("keys").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return np.array(sorted(r["anchor"] for r in counts.where(F.col("n") >= CROWDED).select("anchor").collect()), dtype=np.uint32)


def deal_windows(doc: np.ndarray, unit: np.ndarray, bodies: list[bytes], width: int) -> tuple[list[int], list[int], list[int], list[bytes]]:
    """Rows (anchor, doc, unit, body) for single windows, by document and place.

    Only the first document with a window asks for earlier ones elsewhere, so a window
    never gathers in one place. For the others the answer is known: their row has the
    end of the covered span, in eight bytes, as its body.
    """
    first: dict[bytes, int] = {}
    rows: tuple[list[int], list[int], list[int], list[bytes]] = ([], [], [], [])
    spans: list[list[int]] = []
    places = list(zip(doc.tolist(), unit.tolist(), bodies))
    for own, _, body in places:
        first[body] = min(own, first.get(body, own))
    for own, at, body in places:
        if first[body] == own:
            for column, value in zip(rows, (crc32(body) - (1 << 31), own, at, body)):
                column.append(value)
        elif spans and spans[-1][0] == own and spans[-1][1] <= at <= spans[-1][2]:
            spans[-1][2] = at + width
        else:
            spans.append([own, at, at + width])
    for own, at, end in spans:
        known = end.to_bytes(SPAN_BYTES, "little")
        for column, value in zip(rows, (crc32(own.to_bytes(8, "little", signed=True)) - (1 << 31), own, at, known)):
            column.append(value)
    return rows


def spans_of(windows: np.ndarray, width: int, offsets: np.ndarray) -> Found:
    """Covered spans from the sorted places of repeated windows."""
    cut = np.flatnonzero(np.diff(windows) > 1) + 1 if len(windows) else np.zeros(0, dtype=np.int64)
    stretch = np.searchsorted(offsets, windows, side="right") - 1
    cut = np.union1d(cut, np.flatnonzero(np.diff(stretch)) + 1).astype(np.int64)
    first = np.concatenate([[0], cut]).astype(np.int64) if len(windows) else cut
    last = np.append(cut, len(windows)) - 1 if len(windows) else cut
    own = stretch[first]
    return np.diff(offsets), own, windows[first] - offsets[own], windows[last] + width - offsets[own]


def keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents as (doc, body); rows without a key get one that matches nothing."""
    return docs.select(F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("doc"), F.col(text).alias("body"))


def original_key() -> Column:
    """The key as it was in the input."""
    return F.when(F.col("doc") != _NO_KEY, F.col("doc"))


def repeated_spans(docs: DataFrame, runs_of: Callable[[np.ndarray, np.ndarray, np.ndarray], Runs],
                   index_shard: Callable[[np.ndarray, np.ndarray, np.ndarray], Found], width: int, key: str, text: str) -> DataFrame:
    """``doc`` and ``spans``: pairs of first and end unit, covered by windows that start in an earlier document.

    ``runs_of`` cuts a slice of texts into runs, given the crowded anchors. ``width`` is
    the number of units in a window. ``index_shard`` gets the bytes and
    offsets of distinct stretches and the smallest document that has each.
    """
    def anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, anchor, _, _, _ = runs_of(raw, offsets, np.zeros(0, dtype=np.uint32))
        return row, anchor

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, shared = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
            for first, raw, offsets in text_slices(batch.column(1)):
                row, anchor, unit, begin, end = runs_of(raw, offsets, crowded)
                anchor = upper_half(anchor)
                cuts = np.searchsorted(row, np.arange(len(offsets)))
                keep = np.zeros(len(row), dtype=bool)
                for i in range(len(offsets) - 1):
                    a, b = cuts[i], cuts[i + 1]
                    if b > a:
                        own = np.frombuffer(shared[first + i].as_buffer(), dtype=np.uint32)
                        at = np.minimum(np.searchsorted(own, anchor[a:b]), len(own) - 1)
                        keep[a:b] = own[at] == anchor[a:b]
                keep = np.flatnonzero(keep)
                data = raw.tobytes()
                if len(crowded):
                    alone = np.isin(anchor[keep], crowded)
                    single, keep = keep[alone], keep[~alone]
                    windows = [data[a:b] for a, b in zip(begin[single].tolist(), end[single].tolist())]
                    rows = deal_windows(ids[first + row[single]], unit[single], windows, width)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                                                     ["anchor", "doc", "unit", "body"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor[keep].view(np.int32)), pa.array(ids[first + row[keep]]), pa.array(unit[keep].astype(np.int64)),
                    pa.array([data[a:b] for a, b in zip(begin[keep].tolist(), end[keep].tolist())], pa.binary())], ["anchor", "doc", "unit", "body"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct: dict[bytes, int] = {}
        least: list[int] = []
        members: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        held, last = 0, None

        def answer():
            owner = np.array(least)
            raw = np.frombuffer(b"".join(distinct), dtype=np.uint8)
            units, stretch, start, end = index_shard(raw, np.cumsum([0, *map(len, distinct)]), owner)
            doc, unit, which = (np.concatenate(x) for x in zip(*members))
            later = doc > owner[which]  # all windows of the stretch are in its first document as well
            first = np.flatnonzero(~later)
            pairs, times = ragged(np.searchsorted(stretch, np.arange(len(owner) + 1)), which[first])
            times = np.diff(times)
            base = np.repeat(unit[first], times)
            return pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([doc[later], np.repeat(doc[first], times)])),
                pa.array(np.concatenate([unit[later], base + start[pairs]])),
                pa.array(np.concatenate([unit[later] + units[which[later]], base + end[pairs]]))], ["doc", "start", "end"])

        for batch in batches:
            anchor, doc, unit = (batch.column(i).to_numpy() for i in range(3))
            bodies = batch.column(3).to_pylist()
            if len(crowded):
                known = np.array([len(b) == SPAN_BYTES for b in bodies], dtype=bool)
                ends = np.array([int.from_bytes(b, "little") for b in bodies if len(b) == SPAN_BYTES], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(doc[known]), pa.array(unit[known]), pa.array(ends)], ["doc", "start", "end"])
                anchor, doc, unit = anchor[~known], doc[~known], unit[~known]
                bodies = [b for b in bodies if len(b) != SPAN_BYTES]
            cuts = [0, *(np.flatnonzero(np.diff(anchor)) + 1), len(anchor)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if anchor[a] != last and held > SHARD_BYTES:
                    yield answer()
                    distinct, least, members, held = {}, [], [], 0
                last = anchor[a]
                which = np.empty(b - a, dtype=np.int64)
                for i in range(a, b):
                    at = distinct.setdefault(bodies[i], len(distinct))
                    if at == len(least):
                        least.append(doc[i])
                        held += len(bodies[i])
                    elif doc[i] < least[at]:
                        least[at] = doc[i]
                    which[i - a] = at
                members.append((doc[a:b], unit[a:b], which))
        if members:
            yield answer()

    release_shuffles(docs.sparkSession)
    own = keyed(docs, key, text)
    shared = finish_step(shared_keys(docs, anchors, key, text))
    crowded = crowded_anchors(shared)
    shared = shared.hint("shuffle_hash")
    dealt = own.join(shared, "doc").mapInArrow(stretches, "anchor int, doc long, unit long, body binary")
    found = dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(index, "doc long, start long, end long")
    return finish_step(found.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def covered(spans: pa.Scalar, units: int) -> np.ndarray:
    """Which units of a document lie in one of the spans (a list of structs, or NULL)."""
    change = np.zeros(units + 1, dtype=np.int64)
    if spans.is_valid:
        np.add.at(change, spans.values.field(0).to_numpy(), 1)
        np.add.at(change, spans.values.field(1).to_numpy(), -1)
    return np.cumsum(change[:-1]) > 0
