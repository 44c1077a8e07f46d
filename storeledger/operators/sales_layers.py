"""Sales in three layers, each computed from the one below: order lines, product days, category months.

A day or month can be recomputed by itself, so a job that merges changed orders reads and
writes only the partitions that they touch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .summaries import COMPLETED

MEASURES = {"line_count": "bigint", "quantity": "bigint", "sales": "decimal(22,2)"}


def sales_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines with their order's status, change time and day ``dt``; lines without an order drop."""
    of_order = orders.select("order_id", "order_status", F.coalesce("updated_at", "created_at").alias("changed_at"),
                             F.to_date("created_at").alias("dt"))
    return lines.select("detail_id", "order_id", "product_id", "quantity", "total_price").join(of_order, "order_id")


def product_days(lines: DataFrame) -> DataFrame:
    """Completed sales per product and day. Products with other lines only have a row of zeros.

    The zeros matter when an order is cancelled later: the day is then written anew and not left as it was.
    """
    done = F.col("order_status") == COMPLETED
    return lines.groupBy("product_id", "dt").agg(
        F.count_if(done).alias("line_count"), F.coalesce(F.sum(F.when(done, F.col("quantity"))), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum(F.when(done, F.col("total_price"))), F.lit(0)).cast("decimal(22,2)").alias("sales"))


def category_months(days: DataFrame, products: DataFrame) -> DataFrame:
    """Product days summed per month and the product's category, NULL if the product is unknown."""
    return (days.groupBy("product_id", F.trunc("dt", "month").alias("month")).agg(*[F.sum(m).alias(m) for m in MEASURES])
                .join(products.select("product_id", "category_id"), "product_id", "left")
                .groupBy("category_id", "month").agg(*[F.sum(m).cast(kind).alias(m) for m, kind in MEASURES.items()]))


def restated(layers: dict[str, tuple[DataFrame, DataFrame, str, str]]) -> DataFrame:
    """Every figure that differs between two states of a layer, with the old and the new value (0 where there was none).

    ``layers`` maps a name to the state before, the state after, the key column and the period column.
    """
    def side(name: str, rows: DataFrame, key: str, period: str, own: str, other: str) -> DataFrame:
        return rows.select(F.lit(name).alias("layer"), F.col(period).alias("period"), F.col(key).alias("id"),
                           *[F.col(m).alias(f"{own}_{m}") for m in MEASURES],
                           *[F.lit(0).cast(kind).alias(f"{other}_{m}") for m, kind in MEASURES.items()])

    both = reduce(DataFrame.unionByName, [side(name, rows, key, period, *states) for name, (old, new, key, period) in layers.items()
                                          for rows, states in ((old, ("old", "new")), (new, ("new", "old")))])
    names = [f"{state}_{m}" for m in MEASURES for state in ("old", "new")]
    changed = reduce(lambda a, b: a | b, [F.col(f"old_{m}") != F.col(f"new_{m}") for m in MEASURES])
    return (both.groupBy("layer", "period", "id").agg(*[F.sum(n).cast(MEASURES[n[4:]]).alias(n) for n in names]).where(changed))
