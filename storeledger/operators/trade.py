"""Trade statistics over rolling windows and calendar periods.

The 30-day tables aggregate each input (order lines, refunds, click events)
to the output grain first and join the small results, instead of joining the
raw inputs. A completed refund is spread over its order's lines in proportion
to their amounts, so refunds roll up consistently to product, category and
brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import attach_row, growth_or_zero, mean_of, ratio_or_zero, rnd
from .analysis import SALE_STATUSES
from .clickstream import events_between
from .dimensions import as_date, latest_version
from .facts import promotion_discount_expr


def _full_on_key(a: DataFrame, b: DataFrame) -> DataFrame:
    """Full outer join on ``__key`` where a NULL key is a group of its own."""
    j = a.join(b, a["__key"].eqNullSafe(b["__key"]), "full")
    rest = [a[c] for c in a.columns if c != "__key"] + [b[c] for c in b.columns if c != "__key"]
    return j.select(F.coalesce(a["__key"], b["__key"]).alias("__key"), *rest)


def _window(day, days: int = 30):
    return F.date_sub(day, days - 1), day


def user_trade_30d(orders: DataFrame, lines: DataFrame, products: DataFrame, payments: DataFrame,
                   refunds: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Per user with an order in the 30 days to ``as_of``: orders, amounts, range bought, spacing, payments, refunds."""
    day = as_date(as_of)
    lo, hi = _window(day)
    o = orders.where(F.to_date("created_at").between(lo, hi))
    per = (o.groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("total_amount"),
                mean_of("total_amount").alias("avg_amount"), F.max("total_amount").alias("max_amount"),
                F.min("total_amount").alias("min_amount"), F.max("created_at").alias("last_order_time"),
                F.min("created_at").alias("__first")))
    span_days = (F.col("last_order_time").cast("double") - F.col("__first").cast("double")) / 86400.0
    per = per.withColumn("avg_days_between", F.when(F.col("order_count") > 1, span_days / (F.col("order_count") - 1)))
    prod = latest_version(products.select("product_id", "category_id", "brand_id", "updated_at"), "product_id")
    bought = (lines.select("order_id", "product_id").join(o.select("order_id", "user_id"), "order_id")
              .join(prod, "product_id", "left")
              .groupBy("user_id")
              .agg(F.countDistinct("product_id").alias("product_count"),
                   F.countDistinct("category_id").alias("category_count"),
                   F.countDistinct("brand_id").alias("brand_count")))
    paid = (payments.where((F.col("status") == "success") & F.to_date("create_time").between(lo, hi))
            .groupBy("user_id").agg(F.sum("payment_amount").alias("__paid")))
    refunded = (refunds.where((F.col("status") == "completed") & F.to_date("refund_time").between(lo, hi))
                .groupBy("user_id").agg(F.sum("refund_amount").alias("__ref")))
    j = per.join(bought, "user_id", "left").join(paid, "user_id", "left").join(refunded, "user_id", "left")
    return j.select("user_id", "order_count", F.col("total_amount").cast("decimal(22,2)").alias("total_amount"),
                    "avg_amount", "max_amount", "min_amount",
                    F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
                    F.coalesce("category_count", F.lit(0)).cast("long").alias("category_count"),
                    F.coalesce("brand_count", F.lit(0)).cast("long").alias("brand_count"),
                    "last_order_time", "avg_days_between",
                    F.coalesce("__paid", F.lit(0)).cast("decimal(22,2)").alias("paid_amount"),
                    F.coalesce("__ref", F.lit(0)).cast("decimal(22,2)").alias("refund_amount"))


TRADE_30D_COLUMNS = ["order_count", "amount", "buyer_count", "new_buyer_count", "quantity", "avg_price",
                     "avg_discount", "refund_amount", "refund_order_count", "refund_rate", "cart_count",
                     "wish_count", "review_count", "good_rate", "bad_rate"]


def trade_30d(orders: DataFrame, lines: DataFrame, refunds: DataFrame, events: DataFrame, products: DataFrame,
              level: str = "product", as_of="2023-12-31") -> DataFrame:
    """Thirty-day trade per product, category or brand (``level``).

    Distinct counts, means and rates are computed over the group's own lines,
    not from product rows. Unknown products fall in the NULL group of a
    category or brand roll-up.
    """
    day = as_date(as_of)
    lo, hi = _window(day)
    key = {"product": "product_id", "category": "category_id", "brand": "brand_id"}[level]
    prod = latest_version(products.select("product_id", "category_id", "brand_id", "updated_at"), "product_id")

    def keyed(df: DataFrame) -> DataFrame:
        if level == "product":
            return df.withColumn("__key", F.col("product_id"))
        return df.join(prod.select("product_id", F.col(key).alias("__key")), "product_id", "left")

    firsts = orders.groupBy("user_id").agg(F.to_date(F.min("created_at")).alias("__first_day"))
    o = (orders.where(F.to_date("created_at").between(lo, hi)).select("order_id", "user_id")
         .join(firsts, "user_id", "left"))
    ln = keyed(lines.join(o, "order_id").withColumn("__disc", promotion_discount_expr()))
    new_buyer = F.when(F.col("__first_day").between(lo, hi), F.col("user_id"))
    rated = F.col("rating").isNotNull()
    agg = (ln.groupBy("__key")
           .agg(F.countDistinct("product_id").alias("product_count"),
                F.countDistinct("order_id").alias("order_count"), F.sum("total_price").alias("amount"),
                F.countDistinct("user_id").alias("buyer_count"), F.countDistinct(new_buyer).alias("new_buyer_count"),
                F.sum("quantity").cast("long").alias("quantity"), mean_of("unit_price").alias("avg_price"),
                mean_of("__disc").alias("avg_discount"),
                F.count(F.when(F.trim(F.col("review")) != "", 1)).alias("review_count"),
                F.count(F.when(rated, 1)).alias("__rated"), F.count(F.when(F.col("rating") >= 4, 1)).alias("__good"),
                F.count(F.when(F.col("rating") < 3, 1)).alias("__bad")))
    done = (refunds.where((F.col("status") == "completed") & F.to_date("refund_time").between(lo, hi))
            .groupBy("order_id").agg(F.sum("refund_amount").alias("__refund")))
    order_total = (lines.join(done.select("order_id"), "order_id", "left_semi")
                   .groupBy("order_id").agg(F.sum("total_price").alias("__order_total")))
    shares = keyed(lines.select("order_id", "product_id", "total_price").join(done, "order_id").join(order_total, "order_id")
                   .withColumn("__share", F.when(F.col("__order_total") != 0,
                                                 F.col("__refund").cast("double") * F.col("total_price").cast("double")
                                                 / F.col("__order_total").cast("double")).otherwise(F.lit(0.0))))
    ref = shares.groupBy("__key").agg(F.sum("__share").alias("refund_amount"),
                                      F.countDistinct("order_id").alias("refund_order_count"))
    ev = (events_between(events, lo, hi).where(F.col("item_id").isNotNull() & F.col("behavior_type").isin("cart", "favorite"))
          .dropDuplicates(["behavior_id"])
          .select(F.col("item_id").alias("product_id"), "behavior_type"))
    ev = keyed(ev).groupBy("__key").agg(F.count(F.when(F.col("behavior_type") == "cart", 1)).alias("cart_count"),
                                        F.count(F.when(F.col("behavior_type") == "favorite", 1)).alias("wish_count"))
    if level == "product":
        ev = ev.where(F.col("__key").isNotNull())
    j = _full_on_key(_full_on_key(agg, ref), ev)
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in
            ("product_count", "order_count", "buyer_count", "new_buyer_count", "quantity", "refund_order_count",
             "cart_count", "wish_count", "review_count")}
    cols = [F.col("__key").alias(key)]
    if level != "product":
        cols.append(zero["product_count"].alias("product_count"))
    cols += [zero["order_count"].alias("order_count"),
             F.coalesce("amount", F.lit(0)).cast("decimal(22,2)").alias("amount"),
             zero["buyer_count"].alias("buyer_count"), zero["new_buyer_count"].alias("new_buyer_count"),
             zero["quantity"].alias("quantity"), "avg_price", "avg_discount",
             F.coalesce("refund_amount", F.lit(0.0)).alias("refund_amount"),
             zero["refund_order_count"].alias("refund_order_count"),
             rnd(ratio_or_zero(zero["refund_order_count"], zero["order_count"]), 4).alias("refund_rate"),
             zero["cart_count"].alias("cart_count"), zero["wish_count"].alias("wish_count"),
             zero["review_count"].alias("review_count"),
             rnd(ratio_or_zero("__good", "__rated"), 4).alias("good_rate"),
             rnd(ratio_or_zero("__bad", "__rated"), 4).alias("bad_rate")]
    return j.select(*cols)


def buyer_overview_daily(dim_user: DataFrame, orders: DataFrame, payments: DataFrame, refunds: DataFrame,
                         start="2022-01-01", end="2023-12-31") -> DataFrame:
    """One row per day: registered, new and active users; orders, payments and refunds with amounts."""
    lo, hi = as_date(start), as_date(end)
    spark = orders.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    reg = (dim_user.where(F.col("user_id").isNotNull())
           .groupBy(F.to_date("register_time").alias("day")).agg(F.count(F.lit(1)).alias("__new")))
    before = reg.where(F.col("day") < lo).agg(F.coalesce(F.sum("__new"), F.lit(0)).alias("__base"))
    od = (orders.where(F.to_date("created_at").between(lo, hi))
          .groupBy(F.to_date("created_at").alias("day"))
          .agg(F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("order_count"),
               F.sum("total_amount").alias("order_amount")))
    pay = (payments.where((F.col("status") == "success") & F.to_date("payment_time").between(lo, hi))
           .groupBy(F.to_date("payment_time").alias("day"))
           .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("payment_amount").alias("payment_amount"),
                F.countDistinct("user_id").alias("payer_count")))
    ref = (refunds.where((F.col("status") == "completed") & F.to_date("refund_time").between(lo, hi))
           .groupBy(F.to_date("refund_time").alias("day"))
           .agg(F.count(F.lit(1)).alias("refund_count"), F.sum("refund_amount").alias("refund_amount"),
                F.countDistinct("user_id").alias("refunder_count")))
    # one row per day of the range: a bounded series
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = (days.join(reg, "day", "left").join(od, "day", "left").join(pay, "day", "left").join(ref, "day", "left")
         .transform(lambda df: attach_row(df, before)))
    new = F.coalesce("__new", F.lit(0))
    return j.select("day", (F.col("__base") + F.sum(new).over(w)).cast("long").alias("total_users"),
                    new.cast("long").alias("new_users"),
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
                    F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
                    F.coalesce("order_amount", F.lit(0)).cast("decimal(22,2)").alias("order_amount"),
                    F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
                    F.coalesce("payment_amount", F.lit(0)).cast("decimal(22,2)").alias("payment_amount"),
                    F.coalesce("payer_count", F.lit(0)).cast("long").alias("payer_count"),
                    F.coalesce("refund_count", F.lit(0)).cast("long").alias("refund_count"),
                    F.coalesce("refund_amount", F.lit(0)).cast("decimal(22,2)").alias("refund_amount"),
                    F.coalesce("refunder_count", F.lit(0)).cast("long").alias("refunder_count"),
                    ratio_or_zero(F.coalesce("payment_amount", F.lit(0)), "payer_count").alias("amount_per_payer"))


def period_of(grain: str, ts: F.Column) -> F.Column:
    return F.to_date(F.date_trunc({"day": "day", "week": "week", "month": "month"}[grain], ts))


def previous_period(grain: str, d: F.Column, back: int = 1) -> F.Column:
    if grain == "day":
        return F.date_sub(d, back)
    if grain == "week":
        return F.date_sub(d, 7 * back)
    return F.add_months(d, -back)


def year_before(grain: str, d: F.Column) -> F.Column:
    return F.date_sub(d, 364) if grain == "week" else F.add_months(d, -12)


def product_rank_change(lines: DataFrame, orders: DataFrame, grain: str = "month") -> DataFrame:
    """Per period and product: ordered and paid totals, rank by paid amount and change on the previous period."""
    o = orders.select("order_id", "user_id", "order_status", period_of(grain, F.col("created_at")).alias("period_start"))
    paid = F.col("order_status").isin(*SALE_STATUSES)
    per = (lines.select("order_id", "product_id", "total_price", "quantity").join(o, "order_id")
           .groupBy("period_start", "product_id")
           .agg(F.sum("total_price").alias("ordered_amount"),
                F.coalesce(F.sum(F.when(paid, F.col("total_price"))), F.lit(0)).cast("decimal(22,2)").alias("paid_amount"),
                F.coalesce(F.sum(F.when(paid, F.col("quantity"))), F.lit(0)).cast("long").alias("quantity"),
                F.countDistinct(F.when(paid, F.col("user_id"))).alias("buyer_count")))
    w = Window.partitionBy("period_start").orderBy(F.col("paid_amount").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank_num", F.row_number().over(w))
    prev = ranked.select(F.col("period_start").alias("__p"), F.col("product_id").alias("__pid"),
                         F.col("rank_num").alias("__prev_rank"))
    j = ranked.join(prev, (F.col("__pid") == F.col("product_id"))
                    & (F.col("__p") == previous_period(grain, F.col("period_start"))), "left")
    return j.select("period_start", "product_id", F.col("ordered_amount").cast("decimal(22,2)").alias("ordered_amount"),
                    "paid_amount", "quantity", "buyer_count", "rank_num",
                    (F.col("__prev_rank") - F.col("rank_num")).cast("int").alias("rank_change"))


def trade_stats(orders: DataFrame, lines: DataFrame, products: DataFrame, payments: DataFrame, refunds: DataFrame,
                grain: str = "day") -> DataFrame:
    """Per period with orders: orders, ordered and paid amounts, new and returning buyers, range, rates."""
    o = orders.withColumn("period_start", period_of(grain, F.col("created_at")))
    firsts = orders.groupBy("user_id").agg(period_of(grain, F.min("created_at")).alias("__first_period"))
    paid = F.col("order_status").isin(*SALE_STATUSES)
    per = (o.join(firsts, "user_id", "left").groupBy("period_start")
           .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("ordered_amount"),
                F.coalesce(F.sum(F.when(paid, F.col("actual_amount"))), F.lit(0)).cast("decimal(22,2)").alias("paid_amount"),
                F.countDistinct("user_id").alias("buyer_count"),
                F.countDistinct(F.when(F.col("__first_period") == F.col("period_start"), F.col("user_id"))).alias("new_buyers"),
                F.count(F.when(paid, 1)).alias("__paid_orders")))
    prod = latest_version(products.select("product_id", "category_id", "brand_id", "updated_at"), "product_id")
    rng = (lines.select("order_id", "product_id").join(o.select("order_id", "period_start"), "order_id")
           .join(prod, "product_id", "left").groupBy("period_start")
           .agg(F.countDistinct("product_id").alias("product_count"),
                F.countDistinct("category_id").alias("category_count"),
                F.countDistinct("brand_id").alias("brand_count")))
    pay = (payments.groupBy(period_of(grain, F.col("create_time")).alias("period_start"))
           .agg(F.count(F.when(F.col("status") == "success", 1)).alias("__ok"), F.count(F.lit(1)).alias("__all")))
    ref = (refunds.where(F.col("status") == "completed")
           .groupBy(period_of(grain, F.col("refund_time")).alias("period_start"))
           .agg(F.countDistinct("order_id").alias("__refunded")))
    j = per.join(rng, "period_start", "left").join(pay, "period_start", "left").join(ref, "period_start", "left")
    return j.select("period_start", "order_count", F.col("ordered_amount").cast("decimal(22,2)").alias("ordered_amount"),
                    "paid_amount", "buyer_count", "new_buyers",
                    (F.col("buyer_count") - F.col("new_buyers")).alias("returning_buyers"),
                    F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
                    F.coalesce("category_count", F.lit(0)).cast("long").alias("category_count"),
                    F.coalesce("brand_count", F.lit(0)).cast("long").alias("brand_count"),
                    ratio_or_zero("ordered_amount", "order_count").alias("avg_order_value"),
                    rnd(ratio_or_zero("__ok", "__all"), 4).alias("payment_success_rate"),
                    rnd(ratio_or_zero(F.coalesce("__refunded", F.lit(0)), "__paid_orders"), 4).alias("refund_rate"))


def trade_trend(stats: DataFrame, grain: str = "month") -> DataFrame:
    """Main trade measures with growth on the previous calendar period and on the year before."""
    measures = {"order_count": "orders", "ordered_amount": "ordered_amount", "paid_amount": "paid_amount",
                "buyer_count": "buyers"}
    base = stats.select("period_start", *measures)
    prev = base.select(F.col("period_start").alias("__pp"), *[F.col(m).alias(f"__p_{m}") for m in measures])
    yoy = base.select(F.col("period_start").alias("__yp"), *[F.col(m).alias(f"__y_{m}") for m in measures])
    j = (base.join(prev, previous_period(grain, F.col("period_start")) == F.col("__pp"), "left")
             .join(yoy, year_before(grain, F.col("period_start")) == F.col("__yp"), "left"))
    cols = ["period_start", *measures]
    cols += [rnd(growth_or_zero(m, f"__p_{m}"), 4).alias(f"pop_{n}") for m, n in measures.items()]
    cols += [rnd(growth_or_zero(m, f"__y_{m}"), 4).alias(f"yoy_{n}") for m, n in measures.items()]
    return j.select(*cols)
