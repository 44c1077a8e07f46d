"""Takings from the written payment and refund facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.metrics import ratio_or_zero


def split_by_order(rows: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose order exists, and the others."""
    known = orders.select("order_id")
    return rows.join(known, "order_id", "left_semi").select(*rows.columns), rows.join(known, "order_id", "left_anti").select(*rows.columns)


def takings_daily(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Payments and completed refunds per day and payment method.

    A payment counts on its day, a refund on the day it was completed, under the method of
    the payment that it names.
    """
    zero, none = F.lit(0).cast("decimal(12,2)"), F.lit(0).cast("long")
    paid = payments.select("dt", "payment_method", F.lit(1).cast("long").alias("attempts"), F.col("is_success").cast("long").alias("successes"),
                           F.when(F.col("is_success"), F.col("payment_amount")).otherwise(zero).alias("paid"), none.alias("refunds"), zero.alias("refunded"))
    back = (refunds.where(F.col("is_completed") & F.col("complete_time").isNotNull())
            .join(payments.select("payment_id", "payment_method"), "payment_id", "left")
            .select(F.to_date("complete_time").alias("dt"), "payment_method", none.alias("attempts"), none.alias("successes"), zero.alias("paid"),
                    F.lit(1).cast("long").alias("refunds"), F.col("refund_amount").alias("refunded")))
    daily = paid.unionByName(back).groupBy("dt", "payment_method").agg(
        F.sum("attempts").alias("attempt_count"), F.sum("successes").alias("success_count"), F.sum("paid").cast("decimal(22,2)").alias("paid_amount"),
        F.sum("refunds").alias("refund_count"), F.sum("refunded").cast("decimal(22,2)").alias("refund_amount"))
    return daily.select("dt", "payment_method", "attempt_count", "success_count", ratio_or_zero("success_count", "attempt_count").alias("success_rate"),
                        "paid_amount", "refund_count", "refund_amount", (F.col("paid_amount") - F.col("refund_amount")).alias("net_amount"))
