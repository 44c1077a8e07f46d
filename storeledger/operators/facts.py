"""Facts: business events enriched with their dimensions.

Every fact carries ``dt``, the UTC business date of the event, and is written
partitioned by it. Ordered per-product computations (previous stock balance,
previous price) use segmented scans so that one very busy product does not
end up in a single task.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scale import segmented_previous
from .dimensions import latest_version


def fact_order(orders: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Each order with its user's region and city and a recomputed first-order flag.

    The first order of a user is the earliest by ``created_at`` over all
    statuses, ties to the lower ``order_id``. It is found with a grouped
    ``min`` (map-side combined) and joined back on ``order_id``, which spreads
    evenly even when a few users place very many orders.
    """
    firsts = (orders.groupBy("user_id")
                    .agg(F.min(F.struct("created_at", "order_id")).alias("first"))
                    .select(F.col("first.order_id").alias("order_id"), F.lit(True).alias("__first")))
    users = dim_user.select("user_id", F.col("region").alias("user_region"), F.col("city").alias("user_city"))
    return (orders.join(firsts, "order_id", "left")
                  .join(users, "user_id", "left")
                  .select("order_id", "user_id", "order_status", "total_amount", "actual_amount", "promotion_id",
                          "promotion_discount", "delivery_days", "order_source", "created_at", "user_region",
                          "user_city", F.coalesce(F.col("__first"), F.lit(False)).alias("is_first_order"),
                          F.to_date("created_at").alias("dt")))


def promotion_discount_expr() -> F.Column:
    """List value minus paid total of a promotion-priced line; 0 otherwise (NULL flag is false)."""
    return F.when(F.col("is_promotion_price") == F.lit(True),
                  F.col("original_price") * F.col("quantity") - F.col("total_price")
                  ).otherwise(F.lit(0)).cast("decimal(24,2)")


def order_line_context(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with their order's user, promotion, status, delivery days and date, and the promotion discount.

    The order is joined on ``order_id`` alone; a line of a missing order keeps
    NULL order fields. ``discount_amount`` is recomputed, the stored one ignored.
    """
    o = orders.select("order_id", "user_id", "promotion_id", "order_status", "delivery_days",
                      F.to_date("created_at").alias("dt"))
    return (lines.join(o, "order_id", "left")
                 .select("detail_id", "order_id", "product_id", "user_id", "promotion_id", "order_status",
                         "delivery_days", "quantity", "unit_price", "original_price", "total_price",
                         promotion_discount_expr().alias("discount_amount"), "rating", "is_promotion_price", "dt"))


def fact_order_line(lines: DataFrame, orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each order line with its order's context and product attributes (NULL for unknown products)."""
    p = dim_product.select("product_id", "product_name", "category_id", "category_name", "supplier_id")
    return (order_line_context(lines, orders).join(p, "product_id", "left")
            .select("detail_id", "order_id", "product_id", "user_id", "promotion_id", "order_status",
                    "delivery_days", "product_name", "category_id", "category_name", "supplier_id",
                    "quantity", "unit_price", "original_price", "total_price", "discount_amount",
                    "rating", "is_promotion_price", "dt"))


def signed_quantity(outbound: Iterable[int] = (2,)) -> F.Column:
    out = list(outbound)
    return (F.when(F.col("change_type").isin(out) & F.col("change_type").isNotNull(), -F.col("change_quantity"))
             .otherwise(F.col("change_quantity")))


def fact_stock_movement(logs: DataFrame, products: DataFrame, outbound: Iterable[int] = (2,)) -> DataFrame:
    """Ledger rows with a signed change and balances rebuilt from the previous row.

    ``before_quantity`` is the previous row's stored ``after_quantity`` (0 for a
    product's first row); ``after_quantity`` is before plus the signed change.
    Rows of a product are ordered by ``created_at`` then ``log_id``.
    """
    prod = latest_version(products.select("product_id", "product_name", "category_id", "updated_at"),
                          "product_id").drop("updated_at")
    staged = logs.withColumn("dt", F.to_date("created_at")).withColumn("signed_quantity", signed_quantity(outbound))
    with_prev = segmented_previous(staged, "product_id", "dt", ["created_at", "log_id"], "after_quantity", "__prev_after")
    before = F.coalesce(F.col("__prev_after"), F.lit(0))
    return (with_prev.join(prod, "product_id", "left")
                     .select("log_id", "product_id", "product_name", "category_id", "change_type",
                             F.col("signed_quantity").cast("int").alias("signed_quantity"),
                             before.cast("int").alias("before_quantity"),
                             (before + F.col("signed_quantity")).cast("int").alias("after_quantity"),
                             "related_order_id", "created_at", "dt"))


def fact_price_change(history: DataFrame, products: DataFrame) -> DataFrame:
    """Price log rows with the previous logged price, the change rate and its direction."""
    prod = latest_version(products.select("product_id", "product_name", "updated_at"), "product_id").drop("updated_at")
    staged = history.withColumn("dt", F.to_date("created_at"))
    with_prev = segmented_previous(staged, "product_id", "dt", ["created_at", "history_id"], "new_price", "__old")
    old = F.col("__old")
    rate = (F.when(old.isNull(), F.lit(0.0))
             .when(old == 0, F.lit(None).cast("double"))
             .otherwise((F.col("new_price") - old).cast("double") / old.cast("double")))
    return (with_prev.join(prod, "product_id", "left")
                     .withColumn("price_change_rate", rate)
                     .select("history_id", "product_id", "product_name", old.alias("old_price"), "new_price",
                             "price_change_rate",
                             F.when(F.col("price_change_rate") > 0, "up")
                              .when(F.col("price_change_rate") < 0, "down").otherwise("flat").alias("change_direction"),
                             "created_at", "dt"))


def fact_promotion(promotions: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per promotion: orders, participants, discount and sales of its promotion-priced lines.

    Lines are aggregated per promotion first; the promotion list then drives a
    left join, so unused promotions show zeros and unknown promotion ids drop.
    """
    agg = (order_lines.where((F.col("is_promotion_price") == F.lit(True)) & F.col("promotion_id").isNotNull())
           .groupBy("promotion_id")
           .agg(F.countDistinct("order_id").alias("order_count"),
                F.countDistinct("user_id").alias("participant_count"),
                F.sum("discount_amount").alias("total_discount"),
                F.sum("total_price").alias("total_sales")))
    promos = promotions.select("promotion_id", "promotion_name", "promotion_type", "start_time", "end_time")
    out = promos.join(agg, "promotion_id", "left")
    return out.select(
        "promotion_id", "promotion_name", "promotion_type", "start_time", "end_time",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("participant_count", F.lit(0)).cast("long").alias("participant_count"),
        F.coalesce("total_discount", F.lit(0)).cast("decimal(34,2)").alias("total_discount"),
        F.coalesce("total_sales", F.lit(0)).cast("decimal(22,2)").alias("total_sales"),
        F.when(F.col("total_discount") > 0, F.col("total_sales").cast("double") / F.col("total_discount").cast("double"))
         .otherwise(F.lit(0.0)).alias("promotion_roi"))


def fact_payment(payments: DataFrame, success_status: Iterable[str] = ("success",)) -> DataFrame:
    """Every payment attempt with ``is_success`` (exact, case-sensitive status match)."""
    return payments.select("payment_id", "order_id", "user_id", "payment_method", "payment_amount", "currency",
                           "exchange_rate", "status", "payment_time",
                           F.coalesce(F.col("status").isin(list(success_status)), F.lit(False)).alias("is_success"),
                           F.to_date("create_time").alias("dt"))


def fact_refund(refunds: DataFrame) -> DataFrame:
    """Each refund tied to order, payment and user, with apply, review and completion times."""
    reviewed = F.col("status").isin("approved", "rejected", "completed")
    return refunds.select("refund_id", "order_id", "payment_id", "user_id", "refund_amount", "refund_type",
                          "refund_reason", "status", F.col("create_time").alias("apply_time"),
                          F.when(reviewed, F.col("update_time")).alias("audit_time"),
                          F.col("refund_time").alias("complete_time"),
                          F.coalesce(F.col("status") == "completed", F.lit(False)).alias("is_completed"),
                          F.to_date("create_time").alias("dt"))


def purchase_lines(logs: DataFrame, products: DataFrame, cost_ratio: float = 0.6) -> DataFrame:
    """Purchase lines stood in from inbound movements: one per receipt, at cost, from the product's supplier."""
    prod = latest_version(products.select("product_id", "supplier_id", "category_id", "price", "updated_at"),
                          "product_id").drop("updated_at")
    ratio = F.lit(Decimal(str(cost_ratio)))
    unit_cost = F.round(ratio * F.col("price"), 2).cast("decimal(12,2)")
    return (logs.where(F.col("change_type") == 1)
                .join(prod, "product_id", "inner")
                .select(F.col("log_id").alias("purchase_line_id"), "product_id", "supplier_id", "category_id",
                        F.col("change_quantity").alias("quantity"), unit_cost.alias("unit_cost"),
                        (unit_cost * F.col("change_quantity")).cast("decimal(23,2)").alias("amount"),
                        F.col("created_at").alias("received_at"), F.to_date("created_at").alias("purchase_date")))


def fact_login(logins: DataFrame, window_seconds: int = 3600, medium: int = 3, high: int = 5) -> DataFrame:
    """Logins with a success flag and a risk level from the user's failed attempts in the past hour.

    The status counts without outer spaces and case. Failures are counted over the
    last ``window_seconds`` of the same user, the current attempt included: ``medium``
    or more is medium risk, ``high`` or more is high. An attempt without user or time
    counts by itself. The log is cut into windows of that length and each attempt is
    also seen by the next window, so a user under attack is not one task.
    """
    ok = F.coalesce(F.lower(F.trim("login_status")) == "success", F.lit(False))
    secs = F.col("login_time").cast("long")
    slot = F.floor(secs / window_seconds)
    alone = F.when(F.col("user_id").isNull() | secs.isNull(), F.col("log_id"))
    slots = F.when(alone.isNull(), F.array(slot, slot + 1)).otherwise(F.array(slot))
    w = Window.partitionBy("user_id", "__slot", "__alone").orderBy(secs).rangeBetween(-window_seconds, 0)
    out = (logins.withColumn("is_success", ok).withColumn("__alone", alone)
           .select("*", F.posexplode(slots).alias("__copy", "__slot"))
           .withColumn("recent_failures", F.sum(F.when(F.col("is_success"), 0).otherwise(1)).over(w))
           .where(F.col("__copy") == 0).drop("__copy", "__slot", "__alone"))
    return (out.withColumn("risk_level", F.when(F.col("recent_failures") >= high, "high")
                                           .when(F.col("recent_failures") >= medium, "medium").otherwise("low"))
               .withColumn("is_risky", F.col("risk_level") != "low")
               .withColumn("risk_reason", F.when(F.col("is_risky"),
                                                 F.concat(F.col("recent_failures").cast("string"),
                                                          F.lit(" failed logins within the past hour"))))
               .withColumn("dt", F.to_date("login_time")))
