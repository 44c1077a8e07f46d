"""Encoding text into the pieces of a SentencePiece vocabulary, with N-best segmentations.

The pieces that fit a text form a lattice over its bytes. A forward Viterbi pass
gives the best score from the start to every position; these scores are the exact
remaining cost for a backward A* search from the end, which therefore yields
segmentations strictly from the best to the next best.

No piece reaches from one word into the next, so the lattice of a text falls into
the lattices of its words. The forward pass runs over all distinct words of a slice
of texts at once; the N best segmentations of a text change only the words whose
second choice costs least, and only these are searched backward.

Scores are the vocabulary's log probabilities. Vocabularies built by merging hold
no probabilities but list their pieces by frequency; these get ``-ln(place + 1)``
(Zipf's law). Characters without a piece become byte pieces, so decoding returns
the text exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .text_arrays import ragged, text_slices

SPACE, LINE_END = 0x20, 0x0A
#: Bytes of text whose lattices are held at once.
SLICE = 1 << 19
_MARK = "\u2581"  # how the vocabulary writes a space
_STEP = np.uint64(0x9E3779B97F4A7C15)

EDIT = T.StructType([T.StructField("at", T.IntegerType()), T.StructField("drop", T.IntegerType()),
                     T.StructField("ids", T.ArrayType(T.IntegerType()))])
ENCODED = T.StructType([
    T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    T.StructField("score", T.DoubleType()),
    T.StructField("alternatives", T.ArrayType(T.StructType([
        T.StructField("score", T.DoubleType()), T.StructField("edits", T.ArrayType(EDIT))])))])


class Vocabulary:
    """Pieces and scores of a SentencePiece model file, keyed by UTF-8 bytes with plain spaces."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        byte_ids = {int(names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        if len(byte_ids) < 256:
            raise ValueError("the vocabulary has no byte pieces, so texts could not be restored exactly")
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], dtype=np.int32)
        special = {*byte_ids.values()} | {i for i in ids if model.is_unknown(i) or model.is_control(i) or model.is_unused(i)}
        normal = [i for i in ids if i not in special]
        scores = {i: model.get_score(i) for i in normal}
        if all(float(s).is_integer() for s in scores.values()):
            scores = {i: -math.log(place + 1) for place, i in enumerate(normal, start=1)}
        self.pieces = {names[i].replace(_MARK, " ").encode(): (scores[i], i) for i in normal}
        if any(b" " in p.lstrip(b" ") or b"\n" in p for p in self.pieces):
            raise ValueError("pieces that reach over words or lines are not supported")
        bytes_of = {i: p for p, (_, i) in self.pieces.items()} | {i: bytes([b]) for b, i in byte_ids.items()}
        self.letters = np.frombuffer(b"".join([bytes_of.get(i, b"") for i in ids]), dtype=np.uint8)
        self.letters_at = np.cumsum([0, *(len(bytes_of.get(i, b"")) for i in ids)])
        self.longest = max(map(len, self.pieces))
        self.byte_score = min(scores.values()) - 1.0
        found = sorted((self._hash(p), score, i) for p, (score, i) in self.pieces.items())
        self.hashes = np.array([h for h, _, _ in found], dtype=np.uint64)
        self.scores = np.array([s for _, s, _ in found])
        self.ids = np.array([i for _, _, i in found], dtype=np.int32)
        self.starts = np.zeros(1 << 22, dtype=bool)  # of pieces, by hash; a false hit only costs a look
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                self.starts[self._hash(piece[:end]) >> 42] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = (h * int(_STEP) + b + 1) & 0xFFFFFFFFFFFFFFFF
        return h

    def best(self, word: bytes, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word as (score, ids), best first."""
        size = len(word)
        reach = [0.0] + [-math.inf] * size
        into: list[list] = [[] for _ in range(size + 1)]
        at = 0
        while at < size:
            width = 1
            while at + width < size and word[at + width] & 0xC0 == 0x80:
                width += 1
            edges = [(end, *piece) for end in range(at + 1, min(size, at + self.longest) + 1) if (piece := self.pieces.get(word[at:end]))]
            if word[at:at + width] not in self.pieces:
                edges.append((at + width, self.byte_score * width, tuple(self.byte_ids[b].item() for b in word[at:at + width])))
            for end, score, ids in edges:
                into[end].append((at, score, ids if isinstance(ids, tuple) else (ids,)))
                reach[end] = max(reach[end], reach[at] + score)
            at += width
        agenda = [(-reach[size], 0, size, 0.0, None)]
        found, order = [], 0
        while agenda and len(found) < n:
            _, _, at, tail, path = heapq.heappop(agenda)
            if at == 0:
                ids = []
                while path is not None:
                    ids += path[0]
                    path = path[1]
                found.append((tail, tuple(ids)))
                continue
            for start, score, ids in into[at]:
                order += 1
                heapq.heappush(agenda, (-round(reach[start] + score + tail, 9), -order, start, score + tail, (ids, path)))
        return found

    def forward(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best ids, their offsets, scores and the cost of the second choice for many words at once."""
        length, total = np.diff(offsets), len(raw)
        ends = np.repeat(offsets[1:], length)
        piece_at: list = []
        live, h = np.arange(total), np.zeros(total, dtype=np.uint64)
        for size in range(1, self.longest + 1):
            h = h * _STEP + raw[live + size - 1] + np.uint64(1)
            go = self.starts[h >> np.uint64(42)]
            live, h = live[go], h[go]
            at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            hit = self.hashes[at] == h
            piece_at.append((live[hit], at[hit]))
            go = live + size < ends[live]
            live, h = live[go], h[go]
            if not len(live):
                break
        follows = (raw & 0xC0) == 0x80
        lead = np.maximum.accumulate(np.where(follows, 0, np.arange(total)))
        width = np.bincount(lead, minlength=total)
        own = np.zeros(total, dtype=bool)
        for size, (start, _) in enumerate(piece_at, start=1):
            own[start[width[start] == size]] = True
        lone = np.flatnonzero(~own[lead])
        start = np.concatenate([*(start for start, _ in piece_at), lone])
        size = np.concatenate([np.repeat(np.arange(1, len(piece_at) + 1), [len(start) for start, _ in piece_at]), np.ones(len(lone), dtype=np.int64)])
        found = np.concatenate([at for _, at in piece_at])
        score = np.concatenate([self.scores[found], np.full(len(lone), self.byte_score)])
        which = np.concatenate([self.ids[found], self.byte_ids[raw[lone]]])
        word = np.repeat(np.arange(len(length)), length)[start]
        offset = start - offsets[word]
        here = start + word  # a word has one position more than it has bytes
        reach, rest = np.full(total + len(length), -np.inf), np.full(total + len(length), -np.inf)
        back = np.zeros(total + len(length), dtype=np.int64)
        first, last = offsets[:-1] + np.arange(len(length)), offsets[1:] + np.arange(len(length))
        reach[first] = rest[last] = 0.0
        # edges of one size that end (or start) at one offset touch every word once, so they are relaxed together
        for edges in self._rounds((offset + size) * 64 + size):
            value, to = reach[here[edges]] + score[edges], here[edges] + size[edges]
            better = value > reach[to]
            reach[to[better]], back[to[better]] = value[better], edges[better]
        for edges in reversed(self._rounds(offset * 64 + size)):
            rest[here[edges]] = np.maximum(rest[here[edges]], score[edges] + rest[here[edges] + size[edges]])
        path, at, lanes = [], last.copy(), np.arange(len(length))
        while len(lanes):
            path.append(back[at[lanes]])
            at[lanes] = here[path[-1]]
            lanes = lanes[at[lanes] > first[lanes]]
        path = np.concatenate(path)
        path = path[np.argsort(start[path])]
        through = reach[here] + score + rest[here + size]
        through[path] = -np.inf
        other = np.full(len(length), -np.inf)
        np.maximum.at(other, word, through)
        return which[path], np.searchsorted(start[path], offsets), reach[last], reach[last] - other

    @staticmethod
    def _rounds(key: np.ndarray) -> list[np.ndarray]:
        """Indices grouped by key, smallest key first."""
        order = np.argsort(key, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(key[order])) + 1)


class Encoder:
    """A vocabulary with the segmentations of recently seen words."""

    def __init__(self, vocabulary: Vocabulary, keep: int = 200_000):
        self.vocabulary, self.keep = vocabulary, keep
        self.search = lru_cache(maxsize=20_000)(vocabulary.best)
        self._clear()

    def _clear(self) -> None:
        self.keys, self.order = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.ids, self.offsets = np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64)
        self.best, self.second = np.zeros(0), np.zeros(0)

    def look_up(self, keys: np.ndarray, raw: np.ndarray, starts: np.ndarray, sample: np.ndarray) -> np.ndarray:
        """Places of the words in the kept arrays; new words are segmented and added."""
        if len(self.keys) > self.keep:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[at] == keys
        known &= at < len(self.keys)
        slot = np.empty(len(keys), dtype=np.int64)
        slot[known] = self.order[at[known]]
        fresh = np.flatnonzero(~known)
        if len(fresh):
            take, own = ragged(starts, sample[fresh])
            ids, ids_at, best, second = self.vocabulary.forward(raw[take], own)
            slot[fresh] = len(self.best) + np.arange(len(fresh))
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + ids_at[1:]])
            self.ids = np.concatenate([self.ids, ids])
            self.best, self.second = np.concatenate([self.best, best]), np.concatenate([self.second, second])
            self.keys = np.insert(self.keys, at[fresh], keys[fresh])
            self.order = np.insert(self.order, at[fresh], slot[fresh])
        return slot


def encode_slice(encoder: Encoder, raw: np.ndarray, offsets: np.ndarray, n: int) -> list[tuple[np.ndarray, float, list]]:
    """For each text: ids and score of the best segmentation, and the next ``n - 1`` as edits of it."""
    filled = np.flatnonzero(np.diff(offsets))
    out: list = [(np.zeros(0, dtype=np.int32), 0.0, [])] * (len(offsets) - 1)
    if not len(filled):
        return out
    begins = offsets[filled]
    raw = np.insert(raw, begins, SPACE)  # a text starts like a word
    begins = begins + np.arange(len(begins))
    before = np.concatenate([[LINE_END], raw[:-1]]).astype(np.uint8)
    cut = ((raw == SPACE) & (before != SPACE)) | (raw == LINE_END) | (before == LINE_END)
    cut[begins] = True
    starts = np.concatenate([np.flatnonzero(cut), [len(raw)]])
    place = np.arange(len(raw)) - np.repeat(starts[:-1], np.diff(starts))
    power = np.cumprod(np.full(int(place.max()) + 1, _STEP, dtype=np.uint64))
    code = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    key = np.add.reduceat((code ^ (code >> np.uint64(29))) * power[place], starts[:-1])
    keys, sample, kind = np.unique(key, return_index=True, return_inverse=True)
    kind = encoder.look_up(keys, raw, starts, sample)[kind]
    take, tokens_at = ragged(encoder.offsets, kind)
    tokens, best, second = encoder.ids[take], encoder.best, encoder.second
    word_at = np.concatenate([np.searchsorted(starts, begins), [len(kind)]])
    for row, a, b in zip(filled, word_at[:-1], word_at[1:]):
        total, costs = float(best[kind[a:b]].sum()), second[kind[a:b]]
        near = np.sort(np.argpartition(costs, n - 2)[:n - 1]) if b - a >= n > 1 else np.arange(b - a if n > 1 else 0)
        combos: list[tuple[float, tuple]] = [(0.0, ())]
        for k in near:
            choices = encoder.search(raw[starts[a + k]:starts[a + k + 1]].tobytes(), n)
            combos = heapq.nsmallest(n, (
                (cost + choices[0][0] - score, edits + (((int(k), own_ids),) if j else ()))
                for cost, edits in combos for j, (score, own_ids) in enumerate(choices)))
        first = tokens_at[a]
        out[row] = (tokens[first:tokens_at[b]], total, [
            (total - cost, [(int(tokens_at[a + k] - first), int(tokens_at[a + k + 1] - tokens_at[a + k]), list(own_ids)) for k, own_ids in edits])
            for cost, edits in combos[1:]])
    return out


def decode_ids(vocabulary: Vocabulary, ids) -> str:
    """The text that was encoded."""
    take, _ = ragged(vocabulary.letters_at, np.asarray(ids, dtype=np.int64))
    return vocabulary.letters[take][1:].tobytes().decode("utf-8", "replace")


def _shared_model(docs: DataFrame, model_file: str) -> str:
    """Ship the model file with the job, so that executors need no access to its folder."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return model_file.rstrip("/").rpartition("/")[2]


def _extended(docs: DataFrame, added: T.StructType) -> tuple[DataFrame, T.StructType]:
    """The input without columns that are to be replaced, and the schema with the added ones."""
    kept = docs.drop(*added.names)
    return kept, T.StructType(kept.schema.fields + added.fields)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", n: int = 3, verify: bool = False) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, ``score`` and ``alternatives`` (the next ``n - 1`` segmentations).

    An alternative lists edits of the best ids: at index ``at`` of ``token_ids``,
    ``drop`` ids are replaced by ``ids``. ``verify`` decodes every text again and tells
    in ``restored`` whether it came back unchanged. NULL texts give NULLs, empty texts
    an empty array. Columns of these names are replaced.
    """
    name = _shared_model(docs, model_file)
    added = T.StructType([*ENCODED.fields, T.StructField("n_tokens", T.IntegerType())]
                         + [T.StructField("restored", T.BooleanType())] * verify)
    kept, schema = _extended(docs, added)
    types = [field.type for field in to_arrow_schema(added)]
    at = kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(SparkFiles.get(name)))
        for batch in batches:
            for first, raw, offsets in text_slices(batch.column(at), SLICE):
                part = batch.slice(first, len(offsets) - 1)
                null = part.column(at).is_null().to_pylist()
                rows = [(None,) * 3 if gone else row for gone, row in zip(null, encode_slice(encoder, raw, offsets, n))]
                columns = [*zip(*rows), [None if ids is None else len(ids) for ids, _, _ in rows]]
                if verify:
                    columns.append([None if row[0] is None else decode_ids(encoder.vocabulary, row[0]).encode() == raw[a:b].tobytes()
                                    for row, a, b in zip(rows, offsets, offsets[1:])])
                columns[2] = [own and [{"score": s, "edits": [{"at": i, "drop": d, "ids": ids} for i, d, ids in edits]} for s, edits in own] for own in columns[2]]
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(c, t) for c, t in zip(columns, types))], schema.names)

    return kept.mapInArrow(encode, schema)


def decode_pieces(tokens: DataFrame, model_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that ``ids`` stand for; NULL ids give NULL. A column ``text`` is replaced."""
    name = _shared_model(tokens, model_file)
    kept, schema = _extended(tokens, T.StructType([T.StructField(text, T.StringType())]))
    at = kept.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(SparkFiles.get(name))
        for batch in batches:
            texts = [decode_ids(vocabulary, own.values.to_numpy()) if own.is_valid else None for own in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return kept.mapInArrow(decode, schema)
