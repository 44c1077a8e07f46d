"""Building blocks that keep ordered and global computations distributed.

* ``split_busy_groups`` cuts the rows of a group into blocks of about a million, in order,
  so that a group of any size is ordered by many tasks. Small groups stay one block.
* ``segmented_previous`` and ``segmented_running_sum``: a per-key ``lag`` or running sum.
  The key's timeline is cut into segments (days) and busy segments into blocks; each is
  ordered in its own task, and one small row per block carries the value across.
* ``rank_in_groups``: row numbers within groups, from the place in a block and the sizes of
  the blocks before it.
* ``exact_quantiles``: exact percentiles with linear interpolation from the number of rows
  per distinct value and a running total over the sorted values.
* ``global_running_sum``: a running total over a global order (range partitions, per-partition
  totals, offsets).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Rows that one task orders at a time, roughly.
BLOCK_ROWS = 1_000_000


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def split_busy_groups(df: DataFrame, within: Sequence[str], place: Column, identity: Sequence[str], out: str = "__block",
                      rows: int = BLOCK_ROWS) -> DataFrame:
    """Number the blocks of each ``within`` group along ``place``, an expression that sorts its rows.

    About one row in ``rows``, chosen by a hash of the ``identity`` columns, starts a block. These
    rows are all that is broadcast: less than a millionth of the input's size.
    """
    starts = (df.where(F.pmod(F.xxhash64(*identity), F.lit(rows)) == 0).select(*within, place.alias("__start"))
                .groupBy(*within).agg(F.collect_list("__start").alias("__starts")))
    passed = F.size(F.filter("__starts", lambda start: start <= place))
    return (df.join(F.broadcast(starts), list(within), "left")
              .withColumn(out, F.when(F.col("__starts").isNull(), 0).otherwise(passed)).drop("__starts"))


def segmented_previous(df: DataFrame, key: str, segment: str, order: Sequence[str],
                       value: str, out: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """``lag(value)`` over ``key`` ordered by ``order``; ``segment`` must not decrease along ``order``.

    Equivalent to ``lag(value).over(partitionBy(key).orderBy(*order))`` but the
    ordered work is split by key, segment and blocks of busy segments.
    """
    part = [key, segment, "__block"]
    df = split_busy_groups(df, part[:2], _order_struct(order), order, rows=rows)
    w_in = Window.partitionBy(*part).orderBy(*order)
    staged = (df.withColumn("__prev_in_seg", F.lag(value).over(w_in))
                .withColumn("__pos_in_seg", F.row_number().over(w_in)))
    seg_last = df.groupBy(*part).agg(F.max_by(F.col(value), _order_struct(order)).alias("__seg_last"))
    w_seg = Window.partitionBy(key).orderBy(segment, "__block")
    carry = seg_last.select(*part, F.lag("__seg_last").over(w_seg).alias("__carry"))
    return (staged.join(carry, part, "left")
                  .withColumn(out, F.when(F.col("__pos_in_seg") == 1, F.col("__carry"))
                                    .otherwise(F.col("__prev_in_seg")))
                  .drop("__prev_in_seg", "__pos_in_seg", "__carry", "__block"))


def segmented_running_sum(df: DataFrame, key: str, segment: str, order: Sequence[str],
                          value: str, out: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Inclusive running ``sum(value)`` over ``key`` ordered by ``order``, split like ``segmented_previous``."""
    part = [key, segment, "__block"]
    df = split_busy_groups(df, part[:2], _order_struct(order), order, rows=rows)
    w_in = (Window.partitionBy(*part).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = df.withColumn("__run_in_seg", F.sum(value).over(w_in))
    seg_tot = df.groupBy(*part).agg(F.sum(value).alias("__seg_total"))
    w_seg = (Window.partitionBy(key).orderBy(segment, "__block")
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = seg_tot.select(*part, F.coalesce(F.sum("__seg_total").over(w_seg), F.lit(0)).alias("__carry"))
    return (staged.join(carry, part, "left")
                  .withColumn(out, F.col("__run_in_seg") + F.col("__carry"))
                  .drop("__run_in_seg", "__carry", "__block"))


def rank_in_groups(df: DataFrame, score: str, within: Sequence[str], key: str, out: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Row number from 1 within each group by descending ``score``, NULLs last, ties by ascending ``key``.

    ``df`` is read several times, so it should be a written or checkpointed result.
    """
    place = F.struct(F.col(score).isNull(), -F.col(score), F.col(key))
    df = split_busy_groups(df, within, place, [key], rows=rows)
    sizes = df.groupBy(*within, "__block").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*within).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*within, "__block", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    in_block = Window.partitionBy(*within, "__block").orderBy(F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last())
    return (df.withColumn("__nth", F.row_number().over(in_block)).join(sizes, [*within, "__block"])
              .withColumn(out, (F.col("__before") + F.col("__nth")).cast("int")).drop("__before", "__nth", "__block"))


def exact_quantiles(df: DataFrame, measures: Sequence[str], probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Exact percentiles of each measure over the non-NULL values of ``df``.

    The p-th percentile sits at position ``1 + p (N - 1)`` of the N sorted values,
    interpolated linearly. Returns one row per (measure, p): ``measure``, ``p``,
    ``cut``. Rows are first counted per distinct value, so a value that most rows share is
    one row of the sort.
    """
    stacked = reduce(DataFrame.unionByName, [df.select(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
    counted = stacked.where(F.col("v").isNotNull()).groupBy("measure", "v").agg(F.count(F.lit(1)).alias("n"))
    placed = global_running_sum(counted, [F.col("measure"), F.col("v")], ["measure", "v"], "n", "upto", partitions)
    # one row for each measure, percentile and neighbour
    wanted = (placed.groupBy("measure").agg(F.min(F.col("upto") - F.col("n")).alias("first"), F.sum("n").alias("rows"))
              .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
              .withColumn("pos", F.lit(1.0) + F.col("p") * (F.col("rows") - 1))
              .select("measure", "p", (F.col("pos") - F.floor("pos")).alias("part"),
                      F.explode(F.array(F.col("first") + F.floor("pos"), F.col("first") + F.ceil("pos"))).alias("at")))
    found = placed.join(F.broadcast(wanted), "measure").where((F.col("at") <= F.col("upto")) & (F.col("at") > F.col("upto") - F.col("n")))
    low, high = F.min("v"), F.max("v")
    return found.groupBy("measure", "p").agg((low + F.max("part") * (high - low)).alias("cut"))


def approx_quantiles(df: DataFrame, measures: Sequence[str], probs: Sequence[float],
                     accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles from mergeable sketches (rank error at most N / accuracy)."""
    aggs = [F.percentile_approx(F.col(m).cast("double"), list(probs), accuracy).alias(m) for m in measures]
    row = df.agg(*aggs)
    parts = []
    for m in measures:
        parts.append(row.select(F.lit(m).alias("measure"),
                                F.posexplode(F.col(m)).alias("i", "cut")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    probs_df = df.sparkSession.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "i int, p double")
    return out.join(F.broadcast(probs_df), "i").select("measure", "p", "cut")


def global_running_sum(df: DataFrame, order: Sequence[Column], order_names: Sequence[str],
                       value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Inclusive running total of ``value`` along a global order, without a single-task window.

    ``order`` are sort expressions (e.g. ``F.col('v').desc()``) over the columns
    ``order_names``. Rows are range partitioned on the order, totals per partition
    become offsets, and a running sum runs inside each partition.
    """
    spark = df.sparkSession
    n_parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    staged = (df.repartitionByRange(n_parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("__pid", F.spark_partition_id()))
    staged = cut_lineage(staged)
    totals = staged.groupBy("__pid").agg(F.sum(value).alias("__ptotal"))
    w_off = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: bounded by the partition count
    offsets = totals.select("__pid", F.coalesce(F.sum("__ptotal").over(w_off), F.lit(0)).alias("__offset"))
    w_in = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (staged.join(F.broadcast(offsets), "__pid")
                  .withColumn(out, F.col("__offset") + F.sum(value).over(w_in))
                  .drop("__pid", "__offset"))
