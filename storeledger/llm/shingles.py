"""Column expressions for words and hashed word shingles, evaluated by Spark itself.

A word is a maximal run of characters other than the space and U+0009 to U+000D;
A to Z count as lower case. Intermediate arrays are bound as lambda arguments, so
each is computed once for a row however often it is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\u000b\f\r"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for NULL, empty and blank texts."""
    folded = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    trimmed = F.btrim(folded, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """Hashes of the ``size``-word shingles in text order.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    def combine(h: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(h) - size),
                            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]))
        return (F.when(F.size(h) >= size, grams)
                 .when(F.size(h) > 0, F.array(F.xxhash64(h)))
                 .otherwise(F.array().cast("array<bigint>")))

    return bind(F.transform(words(text), lambda w: F.xxhash64(w)), combine)
