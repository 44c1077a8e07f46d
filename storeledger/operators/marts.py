"""Marts: reporting tables built from the daily summaries.

Each mart takes a date range and works per ``dt`` (or per calendar month), so
a single day and a backfill are the same job. Amounts, means and scores round
to 2 places and rates to 4; ranks use the unrounded score. Min-max scores use
per-day minima and maxima joined back (one row per day). Growth across months
is calendar based and per entity: the value of exactly one (or twelve) months
before, looked up with a range frame over a month index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import (growth_or_zero, ladder, mean_exact, mean_of, minmax_score, month_index,
                                 period_value, ratio_or_zero, rnd)
from ..functions.scale import rank_in_groups
from ..session import cut_lineage
from .dimensions import as_date


def in_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(column) >= as_date(start))
    if end is not None:
        df = df.where(F.col(column) <= as_date(end))
    return df


def ranked_by_day(base: DataFrame, weights: dict[str, float], key: str, invert: Sequence[str] = ()) -> DataFrame:
    """Add the day's min-max ``__score`` and the rank ``rank_num`` by it; ``base`` is computed once for both."""
    return rank_in_groups(minmax_score(cut_lineage(base), weights, ["dt"], "__score", invert), "__score", ["dt"], key, "rank_num")


def user_value_mart(user_daily: DataFrame, start=None, end=None) -> DataFrame:
    """Per day and user level: buying users, mean order count and mean spend (under two names)."""
    mean_amount = rnd(mean_of("total_amount"), 2)
    return (in_range(user_daily, "dt", start, end).groupBy("dt", "user_level")
            .agg(F.count(F.lit(1)).alias("user_count"),
                 rnd(mean_of("order_count"), 2).alias("avg_order_count"),
                 mean_amount.alias("avg_customer_value"),
                 mean_amount.alias("avg_total_amount")))


def promo_sensitivity_mart(user_daily: DataFrame, start=None, end=None) -> DataFrame:
    """Per day and user level: mean discount sensitivity, promotion orders and promotion discount."""
    return (in_range(user_daily, "dt", start, end).groupBy("dt", "user_level")
            .agg(F.count(F.lit(1)).alias("user_count"),
                 rnd(F.avg("discount_sensitivity"), 4).alias("avg_discount_sensitivity"),
                 rnd(mean_of("promotion_order_count"), 2).alias("avg_promotion_orders"),
                 rnd(mean_of("total_promotion_discount"), 2).alias("avg_promotion_discount")))


def user_spend_trend(user_daily: DataFrame, dim_user: DataFrame, start=None, end=None) -> DataFrame:
    """Per month and user: monthly spend with growth on the user's previous month and on the year before.

    Growth is computed over all months first; the range filter comes after.
    """
    monthly = (user_daily.groupBy("user_id", F.trunc("dt", "month").alias("month"))
               .agg(F.sum("total_amount").alias("amount"))
               .withColumn("__m", month_index("month")))
    monthly = (monthly.withColumn("__p1", period_value(monthly, ["user_id"], "__m", "amount", 1))
                      .withColumn("__p12", period_value(monthly, ["user_id"], "__m", "amount", 12)))
    lo = F.trunc(as_date(start), "month") if start is not None else None
    out = monthly
    if lo is not None:
        out = out.where(F.col("month") >= lo)
    if end is not None:
        out = out.where(F.col("month") <= as_date(end))
    out = out.join(dim_user.select("user_id", "user_level"), "user_id", "left")
    return out.select("month", "user_id", "user_level", rnd("amount", 2).alias("total_amount"),
                      rnd(growth_or_zero("amount", "__p1"), 4).alias("mom_rate"),
                      rnd(growth_or_zero("amount", "__p12"), 4).alias("yoy_rate"))


def hot_product_rank(product_daily: DataFrame, start=None, end=None) -> DataFrame:
    """Daily hot products: 0.4 norm(quantity) + 0.3 norm(amount) + 0.3 norm(rating), ranked, no cut-off."""
    base = in_range(product_daily, "dt", start, end).select(
        "dt", "product_id", "category_id", "total_quantity",
        F.col("total_amount").cast("double").alias("total_amount"), F.col("avg_rating").cast("double").alias("avg_rating"))
    scored = ranked_by_day(base, {"total_quantity": 0.4, "total_amount": 0.3, "avg_rating": 0.3}, "product_id")
    return scored.select("dt", "product_id", "category_id", "total_quantity", "total_amount", "avg_rating",
                         rnd("__score", 2).alias("popularity_score"),
                         "rank_num")


def category_sales_mart(product_daily: DataFrame, dim_category: DataFrame, start=None, end=None) -> DataFrame:
    """Per day and category name as stored: sales, quantity, mean product rating, products, share of the day."""
    cats = dim_category.select("category_id", "category_name")
    per = (in_range(product_daily, "dt", start, end).join(F.broadcast(cats), "category_id", "left")
           .groupBy("dt", "category_name")
           .agg(F.sum("total_amount").alias("amount"),
                F.sum("total_quantity").cast("long").alias("total_quantity"),
                F.avg("avg_rating").alias("avg_rating"),
                F.count(F.lit(1)).alias("product_count")))
    day_total = per.groupBy("dt").agg(F.sum("amount").alias("__day"))
    out = per.join(F.broadcast(day_total), "dt")
    return out.select("dt", "category_name", rnd("amount", 2).alias("total_amount"), "total_quantity",
                      rnd("avg_rating", 2).alias("avg_rating"), "product_count",
                      rnd(ratio_or_zero("amount", "__day"), 4).alias("sales_ratio"))


def supplier_score_rank(supplier_daily: DataFrame, start=None, end=None) -> DataFrame:
    """Daily supplier ranking: 0.4 norm(sales) + 0.3 (1 - norm(issue rate)) + 0.3 norm(on-time rate)."""
    base = in_range(supplier_daily, "dt", start, end).select(
        "dt", "supplier_id", F.col("total_sales").cast("double").alias("total_sales"), "on_time_rate", "quality_issue_rate")
    scored = ranked_by_day(base, {"total_sales": 0.4, "quality_issue_rate": 0.3, "on_time_rate": 0.3}, "supplier_id", ["quality_issue_rate"])
    return scored.select("dt", "supplier_id", "total_sales", rnd("on_time_rate", 4).alias("on_time_rate"),
                         rnd("quality_issue_rate", 4).alias("quality_issue_rate"),
                         rnd("__score", 2).alias("supplier_score"),
                         "rank_num")


def supplier_delivery_monthly(supplier_daily_counts: DataFrame, start=None, end=None) -> DataFrame:
    """Per month and supplier: deliveries, on-time and issue rates from summed line counts, growth."""
    monthly = (supplier_daily_counts.groupBy(F.trunc("dt", "month").alias("month"), "supplier_id")
               .agg(F.sum("total_deliveries").cast("long").alias("total_deliveries"),
                    F.sum("on_time_lines").alias("__on_time"),
                    F.sum("issue_lines").alias("__issues"),
                    F.avg("avg_delivery_days").alias("__days"))
               .withColumn("__m", month_index("month")))
    monthly = monthly.withColumn("__p1", period_value(monthly, ["supplier_id"], "__m", "total_deliveries", 1))
    out = in_range(monthly, "month", F.trunc(as_date(start), "month") if start is not None else None, end)
    return out.select("month", "supplier_id", "total_deliveries",
                      rnd(ratio_or_zero("__on_time", "total_deliveries"), 4).alias("on_time_rate"),
                      rnd(ratio_or_zero("__issues", "total_deliveries"), 4).alias("quality_issue_rate"),
                      rnd("__days", 2).alias("avg_delivery_days"),
                      rnd(growth_or_zero("total_deliveries", "__p1"), 4).alias("mom_rate"))


def promotion_effect_rank(promotion_daily: DataFrame, start=None, end=None) -> DataFrame:
    """Daily promotions: 0.3 norm(sales) + 0.3 norm(ROI) + 0.2 norm(customers) + 0.2 norm(discount rate)."""
    sales, cost = F.col("total_sales").cast("double"), F.col("total_discount").cast("double")
    base = in_range(promotion_daily, "dt", start, end).select(
        "dt", "promotion_id", sales.alias("total_sales"), "customer_count", cost.alias("total_discount"),
        F.when(cost > 0, (sales - cost) / cost).otherwise(F.lit(0.0)).alias("promotion_roi"),
        F.when(sales > 0, cost / (sales + cost)).otherwise(F.lit(0.0)).alias("discount_rate"))
    scored = ranked_by_day(base, {"total_sales": 0.3, "promotion_roi": 0.3, "customer_count": 0.2, "discount_rate": 0.2}, "promotion_id")
    return scored.select("dt", "promotion_id", "total_sales", "customer_count", "total_discount",
                         rnd("promotion_roi", 2).alias("promotion_roi"), rnd("discount_rate", 4).alias("discount_rate"),
                         rnd("__score", 2).alias("effectiveness_score"),
                         "rank_num")


def promotion_customer_mart(promotion_customers: DataFrame, start=None, end=None) -> DataFrame:
    """Per promotion and day: orders and spend per customer, and the share who ordered again."""
    return in_range(promotion_customers, "dt", start, end).select(
        "promotion_id", "dt", "customer_count",
        rnd(ratio_or_zero("order_count", "customer_count"), 2).alias("avg_user_orders"),
        rnd(ratio_or_zero("total_amount", "customer_count"), 2).alias("avg_user_amount"),
        rnd(ratio_or_zero("repeat_purchase_count", "customer_count"), 4).alias("retention_rate"))


def turnover_score(days: F.Column) -> F.Column:
    """Turnover-days score of the stock-health marts: <= 7, 30, 60, 90, more -> 100, 80, 60, 40, 20."""
    return ladder([(days <= 7, 100.0), (days <= 30, 80.0), (days <= 60, 60.0), (days <= 90, 40.0)], 20.0)


def _day_number(c: str) -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def inventory_health_daily(stock_daily: DataFrame, product_daily: DataFrame, start=None, end=None) -> DataFrame:
    """Per product and day: stock against thresholds, turnover days from trailing 31-day sales, status, score.

    The trailing mean is a range frame over a per-product series holding the
    balance days and the sales days (at most two rows per product and day).
    """
    bal = in_range(stock_daily, "dt", start, end)
    lookback_lo = F.date_sub(as_date(start), 30) if start is not None else None
    sales = product_daily.select("product_id", "dt", F.col("total_quantity").alias("__q"))
    if lookback_lo is not None:
        sales = sales.where(F.col("dt") >= lookback_lo)
    if end is not None:
        sales = sales.where(F.col("dt") <= as_date(end))
    series = (bal.select("product_id", "dt", F.lit(True).alias("__bal"), F.lit(None).cast("long").alias("__q"))
              .unionByName(sales.select("product_id", "dt", F.lit(False).alias("__bal"), F.col("__q").cast("long"))))
    w = Window.partitionBy("product_id").orderBy(_day_number("dt")).rangeBetween(-30, 0)
    trailing = (series.withColumn("__avg", F.sum("__q").over(w).cast("double") / F.count("__q").over(w))
                .where(F.col("__bal")).select("product_id", "dt", "__avg"))
    j = bal.join(trailing, ["product_id", "dt"])
    st, s, m = F.col("closing_stock"), F.col("safety_stock"), F.col("max_stock")
    stock_d = st.cast("double")
    days = F.when(F.col("__avg") > 0, stock_d / F.col("__avg")).otherwise(F.lit(999999.0))
    j = j.withColumn("turnover_days", days)
    td = F.col("turnover_days")
    status = ladder([(st <= s, F.lit("stockout_risk")), (st >= m, F.lit("overstock")), (td > 90, F.lit("slow"))],
                    F.lit("normal"))
    level = (F.when(st <= s, F.when(s != 0, F.lit(100.0) * stock_d / s))
              .when(st >= m, F.when(m != 0, F.lit(100.0) * (F.lit(2) * m - st).cast("double") / m))
              .otherwise(F.when(s.isNotNull() & m.isNotNull(), F.lit(100.0))))
    safety = F.when(st >= s, F.lit(100.0)).otherwise(F.when(s != 0, F.lit(100.0) * stock_d / s))
    health = F.lit(0.4) * level + F.lit(0.4) * turnover_score(td) + F.lit(0.2) * safety
    return j.select("product_id", "dt", st.cast("long").alias("current_stock"), "safety_stock", "max_stock",
                    F.col("__avg").alias("avg_daily_sales"), "turnover_days", status.alias("stock_status"),
                    rnd(health, 2).alias("stock_health_score"))


def inventory_turnover_monthly(stock_daily: DataFrame, product_daily: DataFrame, products: DataFrame,
                               start=None, end=None) -> DataFrame:
    """Per month and category: turnover over product-days, low and overstock product-days, growth of the rate."""
    bal = stock_daily.withColumn("month", F.trunc("dt", "month"))
    month_sales = (product_daily.groupBy("product_id", F.trunc("dt", "month").alias("month"))
                   .agg(mean_of("total_quantity").alias("__ms")))
    cats = products.select("product_id", "category_id")
    j = bal.join(month_sales, ["product_id", "month"], "left").join(cats, "product_id", "left")
    stock_d = F.col("closing_stock").cast("double")
    days = F.when(F.col("__ms") > 0, stock_d / F.col("__ms")).otherwise(F.lit(999999.0))
    j = j.withColumn("__days", days)
    j = (j.withColumn("__rate", F.when(F.col("__days") > 0, F.lit(30.0) / F.col("__days")).otherwise(F.lit(0.0)))
          .withColumn("__eff", turnover_score(F.col("__days"))))
    monthly = (j.groupBy("month", "category_id")
               .agg(F.avg("__days").alias("avg_turnover_days"), F.avg("__rate").alias("__avg_rate"),
                    F.avg("__eff").alias("avg_efficiency"),
                    F.count(F.when(F.col("closing_stock") <= F.col("safety_stock"), 1)).alias("low_stock_days"),
                    F.count(F.when(F.col("closing_stock") >= F.col("max_stock"), 1)).alias("overstock_days"))
               .withColumn("__m", month_index("month")))
    monthly = monthly.withColumn("__p1", period_value(monthly, ["category_id"], "__m", "__avg_rate", 1))
    out = in_range(monthly, "month", F.trunc(as_date(start), "month") if start is not None else None, end)
    return out.select("month", "category_id", rnd("avg_turnover_days", 2).alias("avg_turnover_days"),
                      rnd("__avg_rate", 4).alias("avg_turnover_rate"), rnd("avg_efficiency", 2).alias("avg_efficiency"),
                      "low_stock_days", "overstock_days",
                      rnd(growth_or_zero("__avg_rate", "__p1"), 4).alias("mom_rate"))


def operations_overall_daily(user_daily: DataFrame, order_summary: DataFrame, stock_health: DataFrame,
                             supplier_daily: DataFrame, start=None, end=None) -> DataFrame:
    """Daily overview from four inputs; a day missing from any of them gets no row."""
    users = (in_range(user_daily, "dt", start, end).groupBy("dt")
             .agg(F.countDistinct("user_id").alias("total_users"), F.sum("total_amount").alias("__sales"),
                  mean_of("total_amount").alias("__avg")))
    orders = (in_range(order_summary, "dt", start, end).groupBy("dt")
              .agg(ratio_or_zero(F.count(F.when(F.col("is_promotion"), 1)), F.count(F.lit(1))).alias("__promo")))
    stock = (in_range(stock_health, "dt", start, end).groupBy("dt")
             .agg(ratio_or_zero(F.count(F.when(F.col("stock_status") == "normal", 1)), F.count(F.lit(1))).alias("__normal"),
                  mean_exact("stock_health_score").alias("__health")))
    sup = (in_range(supplier_daily, "dt", start, end).groupBy("dt")
           .agg(mean_exact("supplier_score").alias("__score")))
    j = users.join(orders, "dt").join(stock, "dt").join(sup, "dt")
    return j.select("dt", "total_users", rnd("__sales", 2).alias("total_sales"), rnd("__avg", 2).alias("avg_customer_value"),
                    rnd("__promo", 4).alias("promotion_order_rate"), rnd("__normal", 4).alias("normal_stock_rate"),
                    rnd("__health", 2).alias("avg_stock_health"), rnd("__score", 2).alias("avg_supplier_score"))


def operations_trend_monthly(order_summary: DataFrame, run_month="2023-12") -> DataFrame:
    """Monthly sales, users, orders and order value up to ``run_month``, with calendar MoM and YoY growth."""
    last = as_date(f"{run_month}-01") if len(str(run_month)) == 7 else F.trunc(as_date(run_month), "month")
    monthly = (order_summary.withColumn("month", F.trunc("dt", "month")).where(F.col("month") <= last)
               .groupBy("month")
               .agg(F.sum("order_amount").alias("__sales"), F.countDistinct("user_id").alias("total_users"),
                    F.countDistinct("order_id").alias("total_orders"), mean_of("order_amount").alias("__avg"))
               .withColumn("__m", month_index("month")))
    monthly = (monthly.withColumn("__s1", period_value(monthly, [], "__m", "__sales", 1))
                      .withColumn("__s12", period_value(monthly, [], "__m", "__sales", 12))
                      .withColumn("__u1", period_value(monthly, [], "__m", "total_users", 1))
                      .withColumn("__u12", period_value(monthly, [], "__m", "total_users", 12)))
    return monthly.select("month", rnd("__sales", 2).alias("total_sales"), "total_users", "total_orders",
                          rnd("__avg", 2).alias("avg_order_amount"),
                          rnd(growth_or_zero("__sales", "__s1"), 4).alias("sales_mom_rate"),
                          rnd(growth_or_zero("total_users", "__u1"), 4).alias("user_mom_rate"),
                          rnd(growth_or_zero("__sales", "__s12"), 4).alias("sales_yoy_rate"),
                          rnd(growth_or_zero("total_users", "__u12"), 4).alias("user_yoy_rate"))
