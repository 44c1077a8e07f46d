"""Daily and lifetime summaries (entity x day aggregates).

Each summary is one conditional aggregate per grain. Where two grains are
needed (per customer, then per promotion) the first aggregate is reduced on
the map side before the second shuffle. Orders are aggregated before they are
joined to lines, so an order's amount counts once however many lines it has.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import ladder, mean_of, ratio_or_zero, row_growth
from .dimensions import as_date, latest_version
from .facts import signed_quantity

COMPLETED = 3
SALE_STATUSES = (1, 2, 3)


def _is_promo_line() -> F.Column:
    return F.col("is_promotion_price") == F.lit(True)


def product_sales_daily(order_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product and day over completed lines: volume, price, rating, promotion share, ranks, growth.

    ``popularity_score`` is computed before NULLs become 0, so an unrated product
    scores 0. Ranks are dense within the day and include lines of unknown
    products, which are dropped afterwards.
    """
    promo = _is_promo_line()
    agg = (order_lines.where(F.col("order_status") == COMPLETED)
           .groupBy("product_id", "dt")
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("quantity").cast("long").alias("total_quantity"),
                F.sum("total_price").alias("total_amount"),
                mean_of("unit_price").alias("avg_price"),
                mean_of("rating").alias("avg_rating"),
                F.count("rating").alias("rating_count"),
                F.sum(F.when(promo, F.col("quantity"))).cast("long").alias("promotion_quantity"),
                F.sum(F.when(promo, F.col("total_price"))).alias("promotion_amount"),
                F.sum(F.when(promo, F.col("discount_amount"))).alias("promotion_discount")))
    pop = (F.lit(0.4) * F.col("total_quantity") + F.lit(0.3) * F.col("order_count")
           + F.lit(0.2) * F.col("rating_count") + F.lit(0.1) * F.col("avg_rating"))
    scored = (agg.withColumn("popularity_score", F.coalesce(pop, F.lit(0.0)))
                 .fillna(0, subset=["avg_rating", "promotion_quantity"])
                 .withColumn("promotion_amount", F.coalesce("promotion_amount", F.lit(0)).cast("decimal(22,2)"))
                 .withColumn("promotion_discount", F.coalesce("promotion_discount", F.lit(0)).cast("decimal(34,2)"))
                 .withColumn("promotion_rate", ratio_or_zero("promotion_quantity", "total_quantity"))
                 .withColumn("discount_rate", ratio_or_zero("promotion_discount", "total_amount")))
    by_day = Window.partitionBy("dt")
    ranked = (scored.withColumn("sales_rank", F.dense_rank().over(by_day.orderBy(F.col("total_amount").desc())))
                    .withColumn("quantity_rank", F.dense_rank().over(by_day.orderBy(F.col("total_quantity").desc()))))
    known = dim_product.select("product_id", "category_id")
    out = row_growth(ranked.join(known, "product_id", "inner"), ["product_id"], "total_amount")
    return out.select("product_id", "dt", "category_id", "order_count", "total_quantity", "total_amount", "avg_price",
                      "avg_rating", "rating_count", "promotion_quantity", "promotion_amount", "promotion_discount",
                      "popularity_score", "promotion_rate", "discount_rate", "sales_rank", "quantity_rank",
                      "mom_rate", "yoy_rate")


def user_behavior_daily(fact_order: DataFrame, order_lines: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Per user and order day, all statuses: orders, amounts, promotion use, products, rating, scores, growth."""
    has_promo = F.col("promotion_id").isNotNull()
    orders = (fact_order.groupBy("user_id", "dt")
              .agg(F.count(F.lit(1)).alias("order_count"),
                   F.sum("total_amount").alias("total_amount"),
                   F.sum("actual_amount").alias("actual_amount"),
                   F.count(F.when(F.col("is_first_order"), 1)).alias("first_order_count"),
                   F.count(F.when(has_promo, 1)).alias("promotion_order_count"),
                   F.sum(F.when(has_promo, F.col("promotion_discount"))).alias("total_promotion_discount")))
    lines = (order_lines.where(F.col("user_id").isNotNull())
             .groupBy("user_id", "dt")
             .agg(F.countDistinct("product_id").alias("product_count"),
                  F.sum("quantity").cast("long").alias("total_quantity"),
                  mean_of("rating").alias("avg_rating")))
    level = dim_user.select("user_id", "user_level")
    j = (orders.join(lines, ["user_id", "dt"], "left").join(level, "user_id", "left")
         .withColumn("avg_order_amount", F.col("total_amount").cast("double") / F.col("order_count"))
         .withColumn("total_promotion_discount", F.coalesce("total_promotion_discount", F.lit(0)).cast("decimal(22,2)"))
         .fillna(0, subset=["product_count", "total_quantity", "avg_rating"]))
    j = (j.withColumn("promotion_sensitivity", ratio_or_zero("promotion_order_count", "order_count"))
          .withColumn("discount_sensitivity", ratio_or_zero("total_promotion_discount", "total_amount"))
          .withColumn("customer_value", F.lit(0.4) * F.col("total_amount").cast("double") + F.lit(0.3) * F.col("order_count")
                      + F.lit(0.2) * F.col("product_count") + F.lit(0.1) * F.col("avg_rating")))
    out = row_growth(j, ["user_id"], "total_amount")
    return out.select("user_id", "dt", "user_level", "order_count", "total_amount", "actual_amount", "first_order_count",
                      "avg_order_amount", "promotion_order_count", "total_promotion_discount", "product_count",
                      "total_quantity", "avg_rating", "promotion_sensitivity", "discount_sensitivity", "customer_value",
                      "mom_rate", "yoy_rate")


def supplier_daily_counts(order_lines: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Per supplier and day over completed lines of known suppliers, with on-time and issue line counts kept."""
    lines = (order_lines.where(F.col("order_status") == COMPLETED)
             .join(dim_supplier.select("supplier_id"), "supplier_id", "left_semi"))
    agg = (lines.groupBy("supplier_id", "dt")
           .agg(F.countDistinct("product_id").alias("product_count"),
                F.countDistinct("category_id").alias("category_count"),
                F.sum("quantity").cast("long").alias("total_quantity"),
                F.sum("total_price").alias("total_sales"),
                mean_of("delivery_days").alias("avg_delivery_days"),
                mean_of("rating").alias("avg_rating"),
                F.count(F.when(_is_promo_line(), 1)).alias("promotion_lines"),
                F.count(F.lit(1)).alias("total_deliveries"),
                F.count(F.when(F.col("delivery_days") <= 3, 1)).alias("on_time_lines"),
                F.count(F.when(F.col("rating") < 3, 1)).alias("issue_lines")))
    agg = (agg.withColumn("on_time_rate", ratio_or_zero("on_time_lines", "total_deliveries"))
              .withColumn("quality_issue_rate", ratio_or_zero("issue_lines", "total_deliveries"))
              .withColumn("sales_rank", F.dense_rank().over(Window.partitionBy("dt").orderBy(F.col("total_sales").desc())))
              .withColumn("supplier_score", F.lit(0.3) * F.col("total_sales").cast("double") + F.lit(30.0) * F.col("on_time_rate")
                          + F.lit(20.0) * (F.lit(1.0) - F.col("quality_issue_rate")) + F.lit(4.0) * F.col("avg_rating")))
    return row_growth(agg, ["supplier_id"], "total_sales")


SUPPLIER_DAILY_COLUMNS = ["supplier_id", "dt", "product_count", "category_count", "total_quantity", "total_sales",
                          "avg_delivery_days", "avg_rating", "promotion_lines", "total_deliveries", "on_time_rate",
                          "quality_issue_rate", "sales_rank", "supplier_score", "mom_rate", "yoy_rate"]


def supplier_performance_daily(order_lines: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Per supplier and day: range, volume, punctuality (``delivery_days <= 3``), issues (``rating < 3``), score."""
    return supplier_daily_counts(order_lines, dim_supplier).select(*SUPPLIER_DAILY_COLUMNS)


def promotion_effect_daily(order_lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion and day over completed lines: reach, categories, sales, discount, repeat customers, scores.

    Two levels: lines are first reduced per customer (line count and amount),
    then per promotion-day. Distinct counts and the sorted category list come
    from a second aggregate over the lines of the same grain.
    """
    promos = promotions.select("promotion_id", "promotion_name", "promotion_type")
    lines = (order_lines.where(F.col("order_status") == COMPLETED)
             .join(promos.select("promotion_id"), "promotion_id", "left_semi"))
    per_customer = (lines.groupBy("promotion_id", "dt", "user_id")
                    .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("amount")))
    customers = (per_customer.groupBy("promotion_id", "dt")
                 .agg(F.count(F.lit(1)).alias("customer_count"),
                      mean_of("lines").alias("avg_customer_lines"),
                      mean_of("amount").alias("avg_customer_amount"),
                      F.count(F.when(F.col("lines") > 1, 1)).alias("repeat_customer_count")))
    reach = (lines.groupBy("promotion_id", "dt")
             .agg(F.countDistinct("order_id").alias("order_count"),
                  F.countDistinct("product_id").alias("product_count"),
                  F.countDistinct("category_id").alias("category_count"),
                  F.array_sort(F.collect_set("category_name")).alias("categories"),
                  F.sum("total_price").alias("total_sales"),
                  F.sum("discount_amount").alias("total_discount")))
    j = reach.join(customers, ["promotion_id", "dt"]).join(promos, "promotion_id")
    sales, disc = F.col("total_sales").cast("double"), F.col("total_discount").cast("double")
    j = (j.withColumn("promotion_roi", F.when(disc > 0, (sales - disc) / disc).otherwise(F.lit(0.0)))
          .withColumn("retention_rate", ratio_or_zero("repeat_customer_count", "customer_count"))
          .withColumn("avg_discount_rate", F.when(sales > 0, disc / sales).otherwise(F.lit(0.0)))
          .withColumn("roi_rank", F.dense_rank().over(Window.partitionBy("dt").orderBy(F.col("promotion_roi").desc())))
          .withColumn("effectiveness_score", F.lit(0.4) * F.col("promotion_roi") + F.lit(30.0) * F.col("retention_rate")
                      + F.lit(30.0) * (F.lit(1.0) - F.col("avg_discount_rate"))))
    out = row_growth(j, ["promotion_id"], "total_sales")
    return out.select("promotion_id", "dt", "promotion_name", "promotion_type", "order_count", "customer_count",
                      "product_count", "category_count", "categories", "total_sales", "total_discount",
                      "avg_customer_lines", "avg_customer_amount", "repeat_customer_count", "promotion_roi",
                      "retention_rate", "avg_discount_rate", "roi_rank", "effectiveness_score", "mom_rate", "yoy_rate")


def inventory_turnover_summary(movements: DataFrame, order_lines: DataFrame, dim_product: DataFrame,
                               as_of="2023-12-31") -> DataFrame:
    """Per product as of a date: ledger stock, mean daily sales, reorders, turnover and three scores.

    Products lacking movements, completed sales or a dimension row drop (inner joins).
    """
    day = as_date(as_of)
    stock = (movements.where(F.col("dt") <= day).groupBy("product_id")
             .agg(F.sum("signed_quantity").cast("long").alias("current_stock"),
                  F.count(F.when(F.col("change_type") == 1, 1)).alias("reorder_times")))
    daily = (order_lines.where((F.col("order_status") == COMPLETED) & (F.col("dt") <= day))
             .groupBy("product_id", "dt").agg(F.sum("quantity").alias("q")))
    sales = daily.groupBy("product_id").agg(mean_of("q").alias("avg_daily_sales"))
    prod = dim_product.select("product_id", "category_id", "safety_stock", "reorder_point", "max_stock")
    j = stock.join(sales, "product_id").join(prod, "product_id")
    s, r, m, st = F.col("safety_stock"), F.col("reorder_point"), F.col("max_stock"), F.col("current_stock")
    days = F.when(F.col("avg_daily_sales") > 0, st.cast("double") / F.col("avg_daily_sales")).otherwise(F.lit(999999.0))
    j = (j.withColumn("turnover_days", days)
          .withColumn("turnover_rate", F.when(st > 0, F.col("avg_daily_sales") / st.cast("double")).otherwise(F.lit(0.0)))
          .withColumn("stock_status", ladder([(st <= s, "low"), (st <= r, "reorder"), (st > m, "overstock")], "normal"))
          .withColumn("stock_health_score", ladder([(st == 0, 0.0), (st <= s, 40.0), (st <= r, 60.0), (st <= m, 100.0),
                                                    (st > m * 1.5, 40.0), (st > m, 70.0)], 90.0)))
    td, rt = F.col("turnover_days"), F.col("reorder_times")
    days_score = ladder([(td <= 30, 100.0), (td <= 60, 80.0), (td <= 90, 60.0)], 40.0)
    reorder_score = ladder([(rt <= 5, 100.0), (rt <= 10, 80.0), (rt <= 15, 60.0)], 40.0)
    j = j.withColumn("inventory_efficiency_score", F.lit(0.4) * days_score + F.lit(0.4) * F.col("stock_health_score")
                     + F.lit(0.2) * reorder_score)
    return j.select("product_id", day.alias("dt"), "category_id", "current_stock", "avg_daily_sales", "reorder_times",
                    "turnover_days", "turnover_rate", "stock_status", "stock_health_score", "inventory_efficiency_score")


def category_turnover(turnover: DataFrame) -> DataFrame:
    """Per category: mean turnover days, rate and efficiency; low-stock and overstock product counts."""
    return (turnover.groupBy("category_id", "dt")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.avg("turnover_days").alias("avg_turnover_days"),
                 F.avg("turnover_rate").alias("avg_turnover_rate"),
                 F.avg("inventory_efficiency_score").alias("avg_efficiency_score"),
                 F.count(F.when(F.col("stock_status") == "low", 1)).alias("low_stock_count"),
                 F.count(F.when(F.col("stock_status") == "overstock", 1)).alias("overstock_count"))
            .select("category_id", "dt", "product_count", "avg_turnover_days", "avg_turnover_rate",
                    "avg_efficiency_score", "low_stock_count", "overstock_count"))


def turnover_report(turnovers: list[DataFrame], categories: DataFrame) -> DataFrame:
    """Category turnovers of several dates side by side, each with the change on the category's date before."""
    rows = reduce(DataFrame.unionByName, turnovers)
    w = Window.partitionBy("category_id").orderBy("dt")  # one row per date of the report
    prev = F.lag("avg_turnover_rate").over(w)
    rate = F.when(F.row_number().over(w) == 1, F.lit(0.0)).when(prev != 0, (F.col("avg_turnover_rate") - prev) / prev)
    names = F.broadcast(categories.select("category_id", "category_name"))
    return (rows.withColumns({"prev_turnover_rate": prev, "mom_rate": rate}).join(names, "category_id", "left")
            .select("category_id", "dt", "category_name", "product_count", "avg_turnover_days", "avg_turnover_rate",
                    "avg_efficiency_score", "low_stock_count", "overstock_count", "prev_turnover_rate", "mom_rate"))


def user_lifetime_stats(dim_user: DataFrame, orders: DataFrame, lines: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Every user's lifetime purchasing; orders are aggregated before lines so amounts count once."""
    day = as_date(as_of)
    o = orders.where(F.to_date("created_at") <= day)
    has_promo = F.col("promotion_id").isNotNull()
    per_user = (o.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("order_count"),
                     F.sum("total_amount").alias("total_amount"),
                     mean_of("total_amount").alias("avg_order_amount"),
                     F.count(F.when(has_promo, 1)).alias("promotion_order_count"),
                     F.sum(F.when(has_promo, F.col("promotion_discount"))).alias("total_promotion_discount")))
    products = (lines.select("order_id", "product_id")
                .join(o.select("order_id", "user_id"), "order_id")
                .groupBy("user_id").agg(F.countDistinct("product_id").alias("product_count")))
    out = (dim_user.select("user_id", "user_level")
           .join(per_user, "user_id", "left").join(products, "user_id", "left"))
    return out.select("user_id", "user_level",
                      F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                      F.col("total_amount").cast("decimal(22,2)").alias("total_amount"), "avg_order_amount",
                      F.coalesce("promotion_order_count", F.lit(0)).cast("long").alias("promotion_order_count"),
                      F.col("total_promotion_discount").cast("decimal(22,2)").alias("total_promotion_discount"),
                      F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
                      day.alias("dt"))


def product_lifetime_stats(dim_product: DataFrame, order_lines: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Every product's lifetime sales with its category, all statuses."""
    day = as_date(as_of)
    promo = _is_promo_line()
    agg = (order_lines.where(F.col("dt") <= day).groupBy("product_id")
           .agg(F.countDistinct("order_id").alias("order_count"),
                F.sum("quantity").cast("long").alias("total_quantity"),
                F.sum("total_price").alias("total_amount"),
                mean_of("unit_price").alias("avg_price"),
                F.sum(F.when(promo, F.col("quantity"))).cast("long").alias("promotion_quantity"),
                F.sum(F.when(promo, F.col("total_price"))).alias("promotion_amount"),
                mean_of("rating").alias("avg_rating")))
    out = dim_product.select("product_id", "category_id", "category_name").join(agg, "product_id", "left")
    return out.select("product_id", "category_id", "category_name",
                      F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                      "total_quantity", F.col("total_amount").cast("decimal(22,2)").alias("total_amount"), "avg_price",
                      "promotion_quantity", F.col("promotion_amount").cast("decimal(22,2)").alias("promotion_amount"),
                      "avg_rating", day.alias("dt"))


def user_order_stats(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per user and order day from flat order-line rows (all statuses); means are per line."""
    flat = (lines.select("order_id", "product_id", "total_price")
            .join(orders.select("order_id", "user_id", F.to_date("created_at").alias("order_date")), "order_id")
            .where(F.col("user_id").isNotNull()))
    return (flat.groupBy("user_id", "order_date")
            .agg(F.countDistinct("order_id").alias("order_count"),
                 F.sum("total_price").alias("total_amount"),
                 mean_of("total_price").alias("avg_amount"),
                 F.max("order_date").alias("last_order_date"),
                 F.countDistinct("product_id").alias("product_count")))


def order_summary(orders: DataFrame) -> DataFrame:
    """One row per order (all statuses) for the operations marts."""
    return orders.select("order_id", "user_id", F.col("total_amount").alias("order_amount"),
                         F.col("promotion_id").isNotNull().alias("is_promotion"), "order_status",
                         F.col("created_at").alias("create_time"), F.to_date("created_at").alias("dt"))


def user_spend_daily(orders: DataFrame) -> DataFrame:
    """Per user and order day the list value of the orders: what the daily totals need of ``user_behavior_daily``."""
    return orders.groupBy("user_id", "dt").agg(F.sum("order_amount").alias("total_amount"))


def stock_daily_balance(logs: DataFrame, products: DataFrame, start="2022-01-01", end="2023-12-31",
                        outbound: Iterable[int] = (2,)) -> DataFrame:
    """Closing stock per product and day, carried over days without movements.

    Movements are first reduced to one row per product and day (map-side), so
    the per-product running sum works on at most one row per day of the range.
    Movements before ``start`` fold into an opening balance.
    """
    lo, hi = as_date(start), as_date(end)
    daily = (logs.where(F.to_date("created_at") <= hi)
             .groupBy("product_id", F.to_date("created_at").alias("dt"))
             .agg(F.sum(signed_quantity(outbound)).cast("long").alias("change")))
    firsts = daily.groupBy("product_id").agg(
        F.min("dt").alias("first_day"),
        F.sum(F.when(F.col("dt") < lo, F.col("change")).otherwise(F.lit(0))).cast("long").alias("opening"))
    days = firsts.select("product_id", "opening",
                         F.explode(F.sequence(F.greatest(F.col("first_day"), lo), hi)).alias("dt"))
    in_range = daily.where(F.col("dt") >= lo)
    w = (Window.partitionBy("product_id").orderBy("dt")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    j = (days.join(in_range, ["product_id", "dt"], "left")
         .withColumn("day_change", F.coalesce("change", F.lit(0)).cast("long"))
         .withColumn("closing_stock", (F.col("opening") + F.sum("day_change").over(w)).cast("long")))
    prod = latest_version(products.select("product_id", "safety_stock", "max_stock", "updated_at"),
                          "product_id").drop("updated_at")
    return (j.join(prod, "product_id", "left")
             .select("product_id", "dt", "closing_stock", "day_change", "safety_stock", "max_stock"))


def promotion_customers_daily(orders: DataFrame) -> DataFrame:
    """Per promotion and day over completed promotion orders: customers, orders, amount, repeat buyers."""
    o = (orders.where((F.col("order_status") == COMPLETED) & F.col("promotion_id").isNotNull())
         .withColumn("dt", F.to_date("created_at")))
    per_user = (o.groupBy("promotion_id", "dt", "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("actual_amount").alias("amt")))
    return (per_user.groupBy("promotion_id", "dt")
            .agg(F.count("user_id").alias("customer_count"),
                 F.sum("n").cast("long").alias("order_count"),
                 F.sum("amt").cast("decimal(22,2)").alias("total_amount"),
                 F.count(F.when(F.col("n") > 1, F.col("user_id"))).alias("repeat_purchase_count")))


def supplier_purchases(purchase_lines: DataFrame) -> DataFrame:
    """Per supplier and month of the stand-in purchase lines: lines, quantity, spend, unit cost, products."""
    agg = (purchase_lines.groupBy("supplier_id", F.trunc("purchase_date", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("purchase_count"),
                F.sum("quantity").cast("long").alias("total_quantity"),
                F.sum("amount").alias("total_spend"),
                F.countDistinct("product_id").alias("product_count")))
    return agg.select("supplier_id", "month", "purchase_count", "total_quantity",
                      F.col("total_spend").cast("decimal(33,2)").alias("total_spend"),
                      ratio_or_zero("total_spend", "total_quantity").alias("avg_unit_cost"), "product_count")
