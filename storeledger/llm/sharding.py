"""Contiguous shards of near-equal byte size.

Rows are put in one global order, the running byte total before each row is known
from per-partition totals, and the order is cut where the total passes equal
targets. The order is by text hash, which keeps equal texts together and mixes
sources; copies of one text are split between shards only where the cut would
otherwise leave the shards uneven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the text hash whose totals are summed one after another.
RANGES = 4096
#: A text with very many copies is ordered in this many parts.
PARTS = 256
#: Groups of copies up to this share of a shard stay whole.
WHOLE_GROUP = 0.01


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """Shard and slot for every row: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 bytes (NULL: none) plus ``overhead``; ``slot`` counts
    from 0 within the shard. Shards differ by little more than the largest text.
    Repeated rows each get a slot. Only hashes and sizes are shuffled, never texts.
    """
    group = ["hash", "text_crc32", "size"]
    part = ["range", *group, "part"]
    rows = docs.select(
        F.col(key).alias(key), (F.coalesce(F.octet_length(text), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("hash"))
    rows = (rows.withColumn("range", F.shiftrightunsigned("hash", 52).cast("int"))
                .withColumn("part", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")))
    totals = rows.groupBy(*part).agg(F.count("*").alias("n"))
    in_range = Window.partitionBy("range").orderBy(*group, "part").rowsBetween(Window.unboundedPreceding, -1)
    in_group = Window.partitionBy("range", *group)
    placed = (totals.withColumn("rows_before", F.coalesce(F.sum("n").over(in_range), F.lit(0)))
                    .withColumn("bytes_before", F.coalesce(F.sum(F.col("n") * F.col("size")).over(in_range), F.lit(0)))
                    .withColumn("group_start", F.min("bytes_before").over(in_group))
                    .withColumn("group_bytes", F.sum(F.col("n") * F.col("size")).over(in_group)))
    by_range = rows.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranges = by_range.select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("range_rows"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("range_bytes"), F.sum("bytes").over(every).alias("all_bytes"))
    within = Window.partitionBy(*part).orderBy(key)
    ordered = (rows.withColumn("nth", F.row_number().over(within) - 1)
                   .join(placed.drop("n"), part).join(F.broadcast(ranges), "range"))
    one = F.col("range_bytes") + F.col("bytes_before") + F.col("nth") * F.col("size") + F.col("size") / 2
    whole = F.col("range_bytes") + F.col("group_start") + F.col("group_bytes") / 2
    middle = F.when(F.col("group_bytes") * shards <= F.col("all_bytes") * WHOLE_GROUP, whole).otherwise(one)
    cut = ordered.select(
        key, "size", "text_crc32", F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("all_bytes"))).cast("int").alias("shard"),
        (F.col("range_rows") + F.col("rows_before") + F.col("nth")).alias("place"))
    starts = cut.groupBy("shard").agg(F.min("place").alias("start"))
    return cut.join(F.broadcast(starts), "shard").select(
        key, "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))
