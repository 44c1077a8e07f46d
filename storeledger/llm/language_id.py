"""Language identification by rank-order profiles of character n-grams.

Each language is described by its most frequent n-grams of one to three letters
(case folded, everything that is no letter counts as one blank). A document is
given the language whose profile is nearest by out-of-place distance: the sum,
over the document's own most frequent n-grams, of how far the ranks lie apart,
with the profile length for n-grams that a profile lacks.

Counting is distributed and covers all learning rows; only the profiles, at most
``size`` n-grams for each language, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"
_FLUSH = 1_000_000


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """Case-folded code for every letter of the basic plane, 0 for all else."""
    codes = np.zeros(1 << 16, dtype=np.uint64)
    for i in range(1 << 16):
        if (c := chr(i)).isalpha():
            low = c.lower()
            codes[i] = ord(low) if len(low) == 1 else i
    return codes


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three symbols with a letter in them, and their counts."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    table = _letter_codes()
    if len(points) and points.max() >= 1 << 16:
        symbols = np.where(points < 1 << 16, table[points & 0xFFFF], 0)
        for high in np.unique(points[points >= 1 << 16]):
            if chr(high).isalpha():
                symbols[points == high] = high
    else:
        symbols = table[points]
    letters = symbols > 0
    if not letters.any():
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    keep = letters.copy()
    keep[1:] |= letters[:-1]
    s = np.concatenate([[0], symbols[keep], [0]]).astype(np.uint64)
    pairs = s[:-1] << np.uint64(21) | s[1:]
    triples = s[:-2] << np.uint64(42) | pairs[1:]
    return np.unique(np.concatenate([s[s > 0], pairs[(s[:-1] > 0) & (s[1:] > 0) | (s[:-1] == 0) ^ (s[1:] == 0)] | np.uint64(1 << 63),
                                     triples[s[1:-1] > 0] ^ np.uint64(1 << 62)]), return_counts=True)


def top_ngrams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, ties by code."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Ranked n-grams for each language over all rows with text and language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        total = 0

        def merged():
            for name, parts in held.items():
                grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(place, weights=np.concatenate([c for _, c in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, counts = ngram_counts(value.as_py())
                held.setdefault(name, []).append((grams, counts))
                total += len(grams)
                if total > _FLUSH:
                    yield from merged()
                    held, total = {}, 0
        yield from merged()

    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= size)
    profiles: dict[str, list] = {}
    # collected at once: shuffle files may be gone when an iterator asks for its next part
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1: ranks agree, 0: nothing in common).

    A text without letters (or NULL, or no profiles at all) is ``und`` with score
    0. Ties go to the first language by name. Columns of these names are replaced.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for name in names for g in profiles[name]], dtype=np.int64).view(np.uint64))
    ranks = np.full((len(names), len(known) + 1), size, dtype=np.int32)
    for i, name in enumerate(names):
        own = np.array(profiles[name], dtype=np.int64).view(np.uint64)
        ranks[i, np.searchsorted(known, own)] = np.arange(len(own))

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for value in texts:
                top = top_ngrams(*ngram_counts(value or ""), size)
                if not len(top) or not names:
                    found.append((UNDETERMINED, 0.0))
                    continue
                at = np.searchsorted(known, top)
                at[at == len(known)] = 0
                at = np.where(known[at] == top, at, len(known))
                own = ranks[:, at]
                apart = np.where(own == size, size, np.abs(own - np.arange(len(top)))).sum(axis=1)
                best = int(np.argmin(apart))
                found.append((names[best], 1.0 - float(apart[best]) / (size * len(top))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    spare = "__language"
    while spare in docs.columns:
        spare += "_"
    return (docs.withColumn(spare, identify(F.col(text).cast("string")))
                .withColumn("lang_pred", F.col(spare)["lang"]).withColumn("score", F.col(spare)["score"]).drop(spare))
