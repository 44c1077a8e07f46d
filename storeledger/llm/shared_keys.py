"""Which hashed keys of a document occur in other documents too.

Near-copy search and passage search both start with this question, and for most
keys the answer is no. Keys travel packed: a map task writes one binary row for
each target partition instead of a row for each key. A key that several documents
of one task share is already known to be shared; the task sends it on once, so a key
found in a large part of all documents never gathers in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import text_slices

#: Keys held by a task before they are packed and sent.
_HELD = 2_000_000
_ENTRY = np.dtype([("key", "<u8"), ("doc", "<i8")])
#: In place of a document: the key is known to be shared, and nobody waits for the answer here.
_KNOWN = np.iinfo(np.int64).min


def _pack(entries: np.ndarray, to: np.ndarray, state: int) -> pa.RecordBatch:
    order = np.argsort(to, kind="stable")
    to, entries = to[order], entries[order]
    cuts = np.flatnonzero(np.diff(to)) + 1
    first = np.concatenate([[0], cuts]) if len(to) else np.zeros(0, dtype=np.int64)
    parts = np.split(entries, cuts) if len(to) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(to[first], pa.int32()), pa.array(np.full(len(parts), state), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
        ["target", "state", "entries"])


def _doc_target(docs: np.ndarray, targets: int) -> np.ndarray:
    return ((docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % targets


def _entries(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    out = np.empty(len(keys), dtype=_ENTRY)
    out["key"], out["doc"] = keys, docs
    return out


def _groups(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries sorted by key, and whether each one's key has more than one document."""
    if not len(keys):
        return keys, docs, np.zeros(0, dtype=bool)
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    first = np.flatnonzero(new)
    several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
    return keys, docs, np.repeat(several, np.diff(np.append(first, len(keys))))


def shared_keys(docs: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                key: str = "doc_id", text: str = "text", count_only: bool = False) -> DataFrame:
    """``doc`` and ``keys`` (the upper 32 bits of each, packed and sorted) for every document with shared keys.

    With ``count_only`` the keys stay behind and ``keys`` holds their number alone.
    ``keys_of`` gets the bytes and offsets of a slice of texts and returns the row and
    the key of each entry. Rows without a ``key`` are left out.
    """
    targets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def answer(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
        if count_only:
            owners, keys = np.unique(owners, return_counts=True)
        return _pack(_entries(keys, owners), _doc_target(owners, targets), 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def flush():
            keys, owners, shared = _groups(*(np.concatenate(x) for x in zip(*held))) if held else _groups(np.zeros(0, np.uint64), np.zeros(0, np.int64))
            yield answer(keys[shared], owners[shared])
            known = keys[shared]
            known = known[np.concatenate([[True], known[1:] != known[:-1]])] if len(known) else known
            rest = _entries(np.concatenate([keys[~shared], known]), np.concatenate([owners[~shared], np.full(len(known), _KNOWN)]))
            yield _pack(rest, ((rest["key"] >> np.uint64(20)) % np.uint64(targets)).astype(np.int64), 0)

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, raw, offsets in text_slices(batch.column(1)):
                row, keys = keys_of(raw, offsets)
                held.append((keys, ids[first + row]))
                total += len(keys)
                if total > _HELD:
                    yield from flush()
                    held, total = [], 0
        yield from flush()

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            for state, packed in zip(batch.column(1).to_pylist(), batch.column(2)):
                own = np.frombuffer(packed.as_buffer(), dtype=_ENTRY)
                if state:
                    yield _pack(own, _doc_target(own["doc"], targets), 1)
                else:
                    waiting.append(own)
        if waiting:
            entries = np.concatenate(waiting)
            keys, owners, shared = _groups(entries["key"], entries["doc"])
            shared &= owners != _KNOWN
            yield answer(keys[shared], owners[shared])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(packed.as_buffer(), dtype=_ENTRY) for batch in batches for packed in batch.column(2)]
        if not parts:
            return
        entries = np.concatenate(parts)
        keys, owners = entries["key"], entries["doc"]
        order = np.lexsort((keys, owners))
        keys, owners = keys[order], owners[order]
        first = np.concatenate([[0], np.flatnonzero(np.diff(owners)) + 1, [len(keys)]])
        if count_only:
            keys, owners = np.add.reduceat(keys, first[:-1]), owners[first[:-1]]
            first = np.arange(len(keys) + 1)
        else:
            keys = (keys >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(first) - 1, 5000):
            cuts = first[at:at + 5001]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners[cuts[:-1]]), pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["doc", "keys"])

    packed = "target int, state int, entries binary"
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return (rows.mapInArrow(send, packed).repartition(targets, "target").mapInArrow(resolve, packed)
                .repartition(targets, "target").mapInArrow(gather, "doc long, keys binary"))
