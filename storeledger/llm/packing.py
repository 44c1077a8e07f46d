"""Training sequences of one length, filled with whole documents where they fit together.

Documents are tokenised and packed in blocks of a few million tokens, so a task's memory
is bounded and nothing is shuffled. Whole windows are cut from the front of long
documents. What remains is packed by its histogram of lengths: every pair and triple of
lengths that fills a window exactly is a column of a non-negative least-squares problem,
whose solution says how often to use each. Rounded, it places most pieces uncut; a greedy
search finds exact fits among the rest, and what is left is laid end to end and cut at
the window's end. A block's last tokens form sequences whose lengths are powers of two,
which need no padding, so no sequence needs any.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text_arrays import ragged, text_slices

#: Bytes of text tokenised at once, and tokens packed at once.
SLICE = 8 << 20
BLOCK = 8_000_000
#: Words whose ids are remembered.
KEEP = 1_000_000


class WordTokenizer:
    """A tokenizer that drops white space; each distinct word is encoded once, whatever its case and the punctuation after it."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if ids(" a  b\n") != ids("a") + ids("b"):
            raise ValueError(f"{file} gives white space ids of its own, so words can't be encoded one by one")
        self.folds = ids("Ab") == ids("ab")
        self.splits = ids("ab.\"") == ids("ab") + ids(".\"")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.offsets = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _parts(self, words: pa.Array) -> pa.ListArray:
        """Each word in lower case and without the punctuation at its end, which follows as a part of its own, where the ids stay the same."""
        plain = words
        if self.folds:  # other letters may have marks that only one case joins
            plain = pc.if_else(pc.string_is_ascii(plain), pc.ascii_lower(plain), plain)
        if self.splits:  # a capital may become a letter and a mark, which belongs to the punctuation
            plain = pc.replace_substring_regex(plain, r"([A-Z\p{Ll}])([!-/:-@\[-`{-~]+)$", r"\1 \2")
        for token in self.added:
            plain = pc.if_else(pc.match_substring(words, token, ignore_case=True), words, plain)
        return pc.ascii_split_whitespace(plain)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text starts."""
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy()
        whole = words.flatten().dictionary_encode()
        parts = self._parts(whole.dictionary)
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.places) > KEEP:
            self._clear()
        fresh = [w for w in distinct if w not in self.places]
        found = []
        for first in range(0, len(fresh), 1000):
            found += [e.ids for e in self.tokenizer.encode_batch_fast(fresh[first:first + 1000], add_special_tokens=False)]
        self.places.update(zip(fresh, range(len(self.places), len(self.places) + len(fresh))))
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for own in found for i in own), dtype=np.uint32, count=int(sizes.sum()))])
        places = np.fromiter(map(self.places.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        take, at = ragged(self.offsets, places[coded.indices.to_numpy()])
        ids, at = self.ids[take], at[parts.offsets.to_numpy()]
        take, at = ragged(at, whole.indices.to_numpy())
        return ids[take], at[bounds - bounds[0]]


@lru_cache(maxsize=1)
def tokenizer_of(file: str) -> WordTokenizer:
    """The tokenizer with the words that earlier tasks of this process have encoded."""
    return WordTokenizer(file)


def exact_fits(count: np.ndarray, window: int) -> np.ndarray:
    """Pairs and triples of the lengths that occur in ``count`` and sum to ``window``; a pair has a 0 as third."""
    there = count > 0
    found = [np.zeros((0, 3), dtype=np.int64)]
    for a in np.flatnonzero(there[:window // 2 + 1]):
        b = np.arange(a, (window - a) // 2 + 1)
        b = b[there[b] & there[window - a - b]]
        found.append(np.stack([np.full(len(b), a), b, window - a - b], axis=1))
        if there[window - a]:
            found.append(np.array([[a, window - a, 0]]))
    return np.concatenate(found)


def repeat_counts(fits: np.ndarray, count: np.ndarray, rounds: int = 60) -> np.ndarray:
    """How often to use each fit: non-negative least squares against ``count``, by multiplicative updates."""
    columns = fits.T

    def gather(by_length: np.ndarray) -> np.ndarray:
        return by_length[columns[0]] + by_length[columns[1]] + by_length[columns[2]]

    def used(times: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(c, times, len(count)) for c in columns)
        total[0] = 0
        return total

    wanted = gather(count.astype(float))
    times = np.full(len(fits), count.sum() / 3 / max(len(fits), 1))
    for _ in range(rounds):
        times *= wanted / np.maximum(gather(used(times)), 1e-12)
    return times


def greedy_fits(count: np.ndarray, window: int) -> Iterator[tuple[int, ...]]:
    """Exact fits of the lengths left in ``count``, longest first; takes them out of ``count``."""
    for a in range(window - 1, 0, -1):
        while count[a]:
            count[a] -= 1
            gap = window - a
            if count[gap]:
                others = (gap,)
            else:
                b = np.arange(1, gap // 2 + 1)
                b = b[(count[b] > 0) & (count[gap - b] > (2 * b == gap))]
                if not len(b):
                    count[a] += 1
                    break
                others = (int(b[-1]), gap - int(b[-1]))
            for other in others:
                count[other] -= 1
            yield a, *others


def plan_windows(count: np.ndarray, window: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Fits with the number of windows to fill by each; ``count`` (pieces by length) keeps what is left."""
    fits = exact_fits(count, window)
    # rounding the running total keeps the sums of neighbouring fits, which share lengths
    total = np.floor(np.cumsum(repeat_counts(fits, count)) + 0.5).astype(np.int64)
    times = np.diff(total, prepend=0)
    for at in np.flatnonzero(times):
        lengths = tuple(int(n) for n in fits[at] if n)
        most = min(int(count[n]) // lengths.count(n) for n in lengths)
        if most:
            most = min(most, int(times[at]))
            for n in lengths:
                count[n] -= most
            yield lengths, most
    for lengths in greedy_fits(count, window):
        yield lengths, 1


def pack_lengths(length: np.ndarray, window: int) -> np.ndarray:
    """Pieces of documents of the given lengths as rows (document, start, length, sequence, offset)."""
    whole, rest = length // window, length % window
    doc = np.repeat(np.arange(len(length)), whole)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces = [np.stack([doc, nth * window, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), dtype=np.int64)], axis=1)]
    sequence = len(doc)

    by_length = np.argsort(rest, kind="stable")
    count = np.bincount(rest, minlength=window + 1)
    taken = np.cumsum(count) - count  # place in by_length of the next document of a length
    last = taken + count
    count[0] = 0
    taken[0] = last[0]
    for lengths, times in plan_windows(count, window):
        offset = 0
        for n in lengths:
            doc = by_length[taken[n]:taken[n] + times]
            taken[n] += times
            pieces.append(np.stack([doc, whole[doc] * window, np.full(times, n), sequence + np.arange(times), np.full(times, offset)], axis=1))
            offset += n
        sequence += times

    doc = np.concatenate([by_length[a:b] for a, b in zip(taken, last)])
    doc_at = np.concatenate([[0], np.cumsum(rest[doc])])
    end = int(doc_at[-1])
    tail = [1 << bit for bit in range(window.bit_length(), -1, -1) if end % window >> bit & 1]
    sequence_at = np.concatenate([np.arange(0, end - end % window + 1, window), end - end % window + np.cumsum(tail, dtype=np.int64)])
    cut = np.union1d(doc_at, sequence_at)
    start, size = cut[:-1], np.diff(cut)
    of, within = np.searchsorted(doc_at, start, side="right") - 1, np.searchsorted(sequence_at, start, side="right") - 1
    pieces.append(np.stack([doc[of], whole[doc[of]] * window + start - doc_at[of], size, sequence + within, start - sequence_at[within]], axis=1))
    return np.concatenate(pieces)


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text",
                   block: int = BLOCK) -> DataFrame:
    """Cut every document into pieces and place each in a sequence of at most ``window`` tokens.

    A document's tokens are its text's ids and ``end_id``; a NULL text has only that one.
    Returns a row for each piece: ``key``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Sequences have ``window`` tokens or a smaller power of two,
    without gaps. Repeated rows are packed once for each; other columns are ignored.
    ``tokenizer_file`` must be of a kind that drops white space.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, next_id = tokenizer_of(SparkFiles.get(name)), TaskContext.get().partitionId() << 33
        for keys, ids, at in token_blocks(batches, tokenizer, end_id, block):
            pieces = pack_lengths(np.diff(at), window)
            doc, start, length, sequence, offset = pieces[np.lexsort((pieces[:, 1], pieces[:, 0]))].T
            bounds = np.append(at[doc] + start, at[-1]).astype(np.int32) * 4
            raw = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            out = pa.RecordBatch.from_arrays([keys.take(pa.array(doc)), *map(pa.array, (start, length)), raw, *map(pa.array, (
                np.diff(at)[doc], sequence + next_id, offset))], ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_id += int(sequence.max()) + 1
            for first in range(0, out.num_rows, 4096):
                yield out.slice(first, 4096)

    kind = dict(rows.dtypes)["key"]
    packed = rows.mapInArrow(pack, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("key", key)


def token_blocks(batches: Iterator[pa.RecordBatch], tokenizer: WordTokenizer, end_id: int, block: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Keys, ids and starts of documents, gathered until there are ``block`` tokens or no more rows."""
    keys, ids, sizes, held = [], [], [], 0

    def gathered() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        return pa.concat_arrays(keys), np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    for batch in batches:
        for first, _, offsets in text_slices(batch.column(1), SLICE):
            part = batch.slice(first, len(offsets) - 1)
            own, at = tokenizer.encode(part.column(1))
            keys.append(part.column(0))
            ids.append(np.insert(own, at[1:], end_id))
            sizes.append(np.diff(at) + 1)
            held += len(ids[-1])
            if held >= block:
                yield gathered()
                keys, ids, sizes, held = [], [], [], 0
    if keys:
        yield gathered()
