"""Document fingerprints: bottom-k sketches of word shingles.

The fingerprint of a text is the sorted list of the ``k`` smallest hashes of its
distinct five-word shingles. Two fingerprints tell how alike the texts are; the
fingerprints of parts merge into that of the whole. Everything is a column
expression, so sketches are made where the rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shingles import bind, shingle_hashes

SKETCH_SIZE = 256


def fingerprint(text: Column, k: int = SKETCH_SIZE, size: int = 5) -> Column:
    """Bottom-k sketch of a text; empty for NULL and for texts without words."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text, size))), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_all(df: DataFrame, by: list[str], sketch: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One merged sketch for each group.

    Hashes are counted once and ranked in blocks before the last step, so a large
    group reaches a single task only as a few sketches.
    """
    block = F.pmod("h", F.lit(64))
    hashes = df.select(*by, F.explode(sketch).alias("h")).distinct().withColumn("block", block)
    inner = Window.partitionBy(*by, "block").orderBy("h")
    least = hashes.withColumn("rank", F.row_number().over(inner)).where(F.col("rank") <= k)
    return least.groupBy(*by).agg(F.slice(F.sort_array(F.collect_list("h")), 1, k).alias(sketch))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the shingle sets; 1 for two empty sketches."""
    return bind(merge(a, b, k), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(
        F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, F.lit(-1)).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` has none."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def with_next(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row beside the next in descending ``key`` order; after the last comes the first.

    Adds ``fingerprint``, ``next_text`` and ``next_fingerprint``. The order is cut at
    quantiles of the key; every piece is ordered on its own, together with a copy of
    the row that its last one continues with. So texts move once, and no task holds
    more than its piece. NULL keys come last; equal keys are ordered by text.
    """
    spark = docs.sparkSession
    pieces = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [(i + 1) / pieces for i in range(pieces)]
    found = docs.agg(F.percentile_approx(key, shares, 50 * pieces).alias("cuts")).first()["cuts"]
    cuts = sorted(set(found or [0]))
    listed = F.lit(cuts)
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    piece = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        (at + step < len(cuts)) & (F.get(listed, at + step - 1) < F.col(key)), at + step).otherwise(at))
    homes = docs.withColumn("piece", piece).withColumn("home", F.explode(F.when(
        F.col(key) == F.get(listed, F.col("piece")),
        F.array(F.struct(F.col("piece").alias("piece"), F.lit(False).alias("guest")),
                F.struct(((F.col("piece") + 1) % len(cuts)).alias("piece"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct(F.col("piece").alias("piece"), F.lit(False).alias("guest"))))))
    dealt = homes.withColumn("piece", F.col("home.piece")).withColumn("guest", F.col("home.guest")).drop("home").repartition("piece")
    order = Window.partitionBy("piece").orderBy(F.desc("guest"), key, text)
    return (dealt.withColumn("fingerprint", fingerprint(F.col(text)))
                 .withColumn("next_text", F.lag(text).over(order))
                 .withColumn("next_fingerprint", F.lag("fingerprint").over(order))
                 .where(~F.col("guest")).drop("piece", "guest"))
