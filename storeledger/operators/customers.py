"""Customers over time: attribute history, retention and the visits that lead to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import month_index, ratio_or_zero
from .analysis import sale_orders
from .clickstream import parse_event_time
from .dimensions import latest_version
from .rules import value_as_of

#: Attributes whose change starts a new row of the history.
TRACKED_COLUMNS = ["username", "email", "phone", "address", "region", "city", "user_level"]


def user_history(users: DataFrame) -> DataFrame:
    """One row per user and period in which the tracked attributes stayed the same.

    Values count exactly as stored and NULL equals NULL; a return to earlier values starts a new row.
    """
    order = Window.partitionBy("user_id").orderBy("updated_at")
    now = F.struct(*TRACKED_COLUMNS)
    versions = users.select("user_id", "updated_at", *TRACKED_COLUMNS).dropDuplicates(["user_id", "updated_at"])
    changes = (versions.withColumn("__before", F.lag(now).over(order))
               .where(F.col("__before").isNull() | ~F.col("__before").eqNullSafe(now)))
    ends = F.lead("updated_at").over(order)
    return changes.select("user_id", F.row_number().over(order).alias("version"), *TRACKED_COLUMNS,
                          F.col("updated_at").alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"))


def user_retention(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Share of the users registered in a month who log in again in each later month."""
    cohorts = (latest_version(users.select("user_id", "register_time", "updated_at"), "user_id")
               .where(F.col("register_time").isNotNull())
               .select("user_id", F.to_date(F.date_trunc("month", "register_time")).alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (logins.where(F.lower(F.trim("login_status")) == "success")
              .where(F.col("user_id").isNotNull() & F.col("login_time").isNotNull())
              .select("user_id", month_index("login_time").alias("__month")).distinct())
    since = (F.col("__month") - month_index("cohort_month")).cast("int")
    return (active.join(cohorts, "user_id").withColumn("months_since", since).where(F.col("months_since") >= 0)
            .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention_rate")))


def referrer_sales(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Sales per month and traffic source, each order credited to its buyer's last visit before it."""
    visits = (events.where(F.col("user_id").isNotNull() & F.col("referrer_type").isNotNull())
              .select("behavior_id", "user_id", "referrer_type", parse_event_time().alias("event_time"))
              .where(F.col("event_time").isNotNull()).dropDuplicates(["behavior_id"]))
    sold = sale_orders(orders).select("order_id", "user_id", "created_at", "actual_amount")
    credited = value_as_of(sold, visits, "user_id", "order_id", "created_at", "event_time", "behavior_id", ["referrer_type"])
    per = (credited.groupBy(F.to_date(F.date_trunc("month", "created_at")).alias("month"),
                            F.col("__asof.referrer_type").alias("referrer_type"))
           .agg(F.count(F.lit(1)).alias("order_count"), F.countDistinct("user_id").alias("buyer_count"),
                F.sum("actual_amount").cast("decimal(22,2)").alias("sales")))
    # a handful of sources per month
    return per.withColumn("share", ratio_or_zero("sales", F.sum("sales").over(Window.partitionBy("month"))))


def abandoned_carts(events: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products that a user put in the cart and did not order afterwards, to remind them.

    Cancelled orders don't count. Carts and orders are each reduced to one row per user and
    product before they meet, so a flash-sale product in very many carts is no hot key.
    """
    carts = (events.where((F.col("behavior_type") == "cart") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
             .withColumn("at", parse_event_time()).where(F.col("at").isNotNull()).dropDuplicates(["behavior_id"])
             .groupBy("user_id", F.col("item_id").alias("product_id")).agg(F.count(F.lit(1)).alias("cart_count"), F.max("at").alias("last_cart_time")))
    bought = (lines.select("order_id", "product_id").join(orders.where(F.col("order_status") != 4).select("order_id", "user_id", "created_at"), "order_id")
              .groupBy("user_id", "product_id").agg(F.max("created_at").alias("last_order")))
    left = (carts.join(bought, ["user_id", "product_id"], "left").where(F.col("last_order").isNull() | (F.col("last_order") < F.col("last_cart_time")))
            .join(products.select("product_id", "product_name", "price"), "product_id", "left"))
    return left.select("user_id", "product_id", "cart_count", "last_cart_time", F.col("last_order").isNotNull().alias("bought_before"), "product_name", "price")
