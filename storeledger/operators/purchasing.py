"""Purchasing: lines bought from suppliers, deliveries against the stock ledger, and what to reorder.

Items whose purchase order is missing are quarantined and count nowhere; an item
of a canceled order is canceled too.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import ratio_or_zero
from .dimensions import as_date

CANCELED = "canceled"
#: Statuses of purchase orders whose pending items are still expected.
OPEN_STATUSES = ("pending", "approved", "shipped")


def _zero(c: str, kind: str = "long") -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)


def supplier_order_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each purchase item with its order's supplier and date, and whether it or its order is canceled."""
    known = orders.select("purchase_order_id", "supplier_id", "order_date", F.col("status").alias("order_status"))
    canceled = (F.col("status") == CANCELED) | (F.col("order_status") == CANCELED)
    return items.join(known, "purchase_order_id").withColumn("is_canceled", F.coalesce(canceled, F.lit(False)))


def items_without_order(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Purchase items whose order is missing."""
    return items.join(orders.select("purchase_order_id"), "purchase_order_id", "left_anti")


def supplier_orders_monthly(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per supplier and month of the order date: orders, lines, quantities, spend, fill rate and punctuality."""
    month = F.trunc("order_date", "month").alias("month")
    live = F.coalesce(F.col("status") != CANCELED, F.lit(True))
    dated = live & F.col("actual_delivery_date").isNotNull() & F.col("expected_delivery_date").isNotNull()
    per = (orders.groupBy("supplier_id", month)
           .agg(F.count(F.when(live, 1)).alias("order_count"), F.count(F.when(~live, 1)).alias("canceled_count"),
                F.count(F.when(dated, 1)).alias("__dated"),
                F.count(F.when(dated & (F.col("actual_delivery_date") <= F.col("expected_delivery_date")), 1)).alias("__on_time")))
    bought = (lines.where(~F.col("is_canceled")).groupBy("supplier_id", month)
              .agg(F.count(F.lit(1)).alias("line_count"), F.countDistinct("product_id").alias("product_count"),
                   F.sum("quantity").alias("ordered_quantity"), F.sum("received_quantity").alias("received_quantity"),
                   F.sum("total_price").alias("amount")))
    return per.join(bought, ["supplier_id", "month"], "left").select(
        "supplier_id", "month", "order_count", "canceled_count", _zero("line_count"), _zero("product_count"),
        _zero("ordered_quantity"), _zero("received_quantity"), _zero("amount", "decimal(24,2)"),
        ratio_or_zero(F.coalesce("received_quantity", F.lit(0)), "ordered_quantity").alias("fill_rate"),
        ratio_or_zero("__on_time", "__dated").alias("on_time_rate"))


def purchase_receipt_match(orders: DataFrame, items: DataFrame, logs: DataFrame) -> DataFrame:
    """Per product and day: goods received on purchase orders against inbound bookings of the stock ledger."""
    delivered = orders.where(F.col("actual_delivery_date").isNotNull()).select(
        "purchase_order_id", F.col("actual_delivery_date").alias("dt"))
    bought = (items.where(F.col("received_quantity") > 0).join(delivered, "purchase_order_id")
              .groupBy("product_id", "dt").agg(F.sum("received_quantity").alias("__bought")))
    booked = (logs.where(F.col("change_type") == 1).groupBy("product_id", F.to_date("created_at").alias("dt"))
              .agg(F.sum("change_quantity").alias("__booked")))
    purchased, ledger = F.coalesce("__bought", F.lit(0)).cast("long"), F.coalesce("__booked", F.lit(0)).cast("long")
    gap = ledger - purchased
    result = (F.when(F.col("__booked").isNull(), "not_booked").when(F.col("__bought").isNull(), "no_purchase")
               .when(gap < 0, "short").when(gap > 0, "surplus").otherwise("matched"))
    return bought.join(booked, ["product_id", "dt"], "full").select(
        "product_id", "dt", purchased.alias("purchased_quantity"), ledger.alias("booked_quantity"),
        gap.alias("difference"), result.alias("result"))


def replenishment_plan(products: DataFrame, logs: DataFrame, orders: DataFrame, items: DataFrame,
                       cost_ratio: float = 0.6) -> DataFrame:
    """Products whose stock plus open purchases is at or below the reorder point, filled up to maximum stock."""
    signed = (F.when(F.col("change_type").isin(1, 3), F.col("change_quantity"))
               .when(F.col("change_type").isin(2, 4), -F.col("change_quantity")))
    ledger = logs.groupBy("product_id").agg(F.sum(signed).alias("stock"))
    expected = F.greatest(F.col("quantity") - F.coalesce("received_quantity", F.lit(0)), F.lit(0))
    coming = (items.where(F.col("status") == "pending")
              .join(orders.where(F.col("status").isin(*OPEN_STATUSES)).select("purchase_order_id"), "purchase_order_id", "left_semi")
              .groupBy("product_id").agg(F.sum(expected).alias("on_order")))
    plan = (products.select("product_id", "supplier_id", "reorder_point", "max_stock",
                            F.round(F.lit(Decimal(str(cost_ratio))) * F.col("price"), 2).cast("decimal(12,2)").alias("unit_cost"))
            .join(ledger, "product_id", "left").join(coming, "product_id", "left")
            .withColumns({"stock": _zero("stock"), "on_order": _zero("on_order")})
            .withColumn("available", F.col("stock") + F.col("on_order"))
            .where((F.col("available") <= F.col("reorder_point")) & (F.col("available") < F.col("max_stock")))
            .withColumn("suggested_quantity", F.col("max_stock") - F.col("available")))
    return plan.select("product_id", "supplier_id", "stock", "on_order", "available", "reorder_point", "max_stock",
                       "suggested_quantity", "unit_cost",
                       (F.col("suggested_quantity") * F.col("unit_cost")).cast("decimal(24,2)").alias("estimated_cost"))


def stock_ageing(logs: DataFrame, as_of="2023-12-31") -> DataFrame:
    """How long each product's stock on hand has lain, to find goods that don't sell.

    Goods leave in the order in which they came, so what is left are the units received last.
    Receipts are summed per day first: a product has at most one row for each day it was
    restocked, however busy it is.
    """
    day = as_date(as_of)
    received, issued = F.col("change_type").isin(1, 3), F.col("change_type").isin(2, 4)
    units = lambda which: F.coalesce(F.sum(F.when(which, F.col("change_quantity"))), F.lit(0)).cast("long")
    daily = (logs.where((F.to_date("created_at") <= day) & (F.col("change_quantity") > 0) & (received | issued))
                 .groupBy("product_id", F.to_date("created_at").alias("received_on")).agg(units(received).alias("received"), units(issued).alias("issued")))
    latest_first = Window.partitionBy("product_id").orderBy(F.desc("received_on"))
    left = (daily.withColumn("stock", F.sum(F.col("received") - F.col("issued")).over(Window.partitionBy("product_id")))
                 .withColumn("later", F.sum("received").over(latest_first) - F.col("received"))
                 .withColumn("units", F.greatest(F.lit(0), F.least("received", F.col("stock") - F.col("later"))))
                 .where("stock > 0 AND units > 0").withColumn("age", F.datediff(day, "received_on")))
    aged = lambda low, high: F.coalesce(F.sum(F.when(F.col("age").between(low, high), F.col("units"))), F.lit(0)).cast("long")
    return left.groupBy("product_id").agg(
        F.max("stock").alias("stock"), aged(0, 30).alias("units_30"), aged(31, 60).alias("units_60"), aged(61, 90).alias("units_90"),
        aged(91, 10**6).alias("units_older"), (F.sum(F.col("units") * F.col("age")) / F.sum("units")).alias("avg_age_days"), F.max("age").alias("oldest_days"))
