"""How orders fare: completion, payment, filters over sales, offers and products bought together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import attach_row, growth_or_null, ladder
from ..session import cut_lineage
from .analysis import sale_orders


def _month(c: str) -> F.Column:
    return F.to_date(F.date_trunc("month", F.col(c)))


def order_completion_monthly(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per month and region: orders by status, refunded orders, and how long payment and delivery take."""
    paid = payments.where(F.col("status") == "success").groupBy("order_id").agg(F.min("payment_time").alias("__paid_at"))
    refunded = refunds.where(F.col("status") == "completed").select("order_id").distinct().withColumn("__refunded", F.lit(True))
    minutes = (F.unix_micros("__paid_at") - F.unix_micros("created_at")) / 60e6
    names = {0: "unpaid_count", 1: "paid_count", 2: "shipped_count", 3: "completed_count", 4: "cancelled_count"}
    per = (orders.join(paid, "order_id", "left").join(refunded, "order_id", "left")
           .groupBy(_month("created_at").alias("month"), "region")
           .agg(F.count(F.lit(1)).alias("order_count"),
                *[F.count(F.when(F.col("order_status") == s, 1)).alias(name) for s, name in names.items()],
                F.count("__refunded").alias("__refunds"), F.avg(minutes).alias("avg_payment_minutes"),
                F.avg("delivery_days").alias("avg_delivery_days")))
    return per.select("month", "region", "order_count", *names.values(),
                      (F.col("completed_count") / F.col("order_count")).alias("completion_rate"),
                      (F.col("cancelled_count") / F.col("order_count")).alias("cancel_rate"),
                      (F.col("__refunds") / F.col("order_count")).alias("refund_rate"),
                      "avg_payment_minutes", "avg_delivery_days")


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every order with its successful payments and completed refunds, and the first thing wrong with it.

    Orders known only from payments or refunds stay, as ``no_order``.
    """
    ok, done = F.col("status") == "success", F.col("status") == "completed"
    paid = payments.groupBy("order_id").agg(F.count(F.when(ok, 1)).alias("__n"), F.sum(F.when(ok, F.col("payment_amount"))).alias("__paid"))
    back = refunds.groupBy("order_id").agg(F.sum(F.when(done, F.col("refund_amount"))).alias("__back"))
    j = (orders.select("order_id", "order_status", "actual_amount", F.lit(True).alias("__known"))
         .join(paid, "order_id", "full").join(back, "order_id", "full")
         .select("order_id", "order_status", "actual_amount", "__known",
                 F.coalesce("__n", F.lit(0)).cast("long").alias("payment_count"),
                 F.coalesce("__paid", F.lit(0)).cast("decimal(22,2)").alias("paid_amount"),
                 F.coalesce("__back", F.lit(0)).cast("decimal(22,2)").alias("refund_amount")))
    n, paid_sum, back_sum = F.col("payment_count"), F.col("paid_amount"), F.col("refund_amount")
    finding = ladder([(F.col("__known").isNull(), F.lit("no_order")),
                      (F.col("order_status").isin(1, 2, 3) & (n == 0), F.lit("not_paid")),
                      (n > 1, F.lit("paid_twice")),
                      (back_sum > paid_sum, F.lit("refund_too_high")),
                      ((F.col("order_status") == 4) & (back_sum < paid_sum), F.lit("refund_due")),
                      ((n > 0) & (paid_sum != F.col("actual_amount")), F.lit("amount_differs"))], F.lit("ok"))
    return j.withColumn("finding", finding).drop("__known")


def sales_filter_cube(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales for every combination of category, region and channel filters.

    Lines are first summed per order and category, so that the eight combinations expand fewer rows.
    """
    filters = ["category_id", "region", "channel"]
    o = sale_orders(orders).select("order_id", "user_id", _month("created_at").alias("month"), "region",
                                   F.col("order_source").alias("channel"))
    per_order = (lines.select("order_id", "product_id", "total_price", "quantity").join(o, "order_id")
                 .join(products.select("product_id", "category_id"), "product_id", "left")
                 .groupBy("month", "order_id", "user_id", *filters)
                 .agg(F.sum("total_price").alias("__sales"), F.sum("quantity").alias("__quantity")))
    sets = [["month", *chosen] for n in range(4) for chosen in combinations(filters, n)]
    cube = (per_order.groupingSets(sets, "month", *filters)
            .agg(F.sum("__sales").cast("decimal(22,2)").alias("sales"), F.sum("__quantity").alias("quantity"),
                 F.countDistinct("order_id").alias("order_count"), F.countDistinct("user_id").alias("buyer_count"),
                 *[(F.grouping(c) == 0).alias(f"__{c}") for c in filters]))
    return cube.select("month", F.col("__category_id").alias("by_category"), F.col("__region").alias("by_region"),
                       F.col("__channel").alias("by_channel"), *filters, "sales", "quantity", "order_count", "buyer_count")


def products_bought_together(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of products that share a sale order, with support, confidence and lift.

    A basket is one order's distinct products; pairs are formed within it, so no join on products is needed.
    """
    baskets = cut_lineage(lines.select("order_id", "product_id").join(sale_orders(orders).select("order_id"), "order_id")
                          .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items")))
    total = baskets.agg(F.count(F.lit(1)).alias("__all"))
    single = baskets.select(F.explode("items").alias("__item")).groupBy("__item").agg(F.count(F.lit(1)).alias("__n"))
    firsts = baskets.select("items", F.posexplode("items").alias("__at", "product_a"))
    pairs = (firsts.select("product_a", F.explode(F.slice("items", F.col("__at") + 2, F.size("items"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_count")))
    j = (pairs.join(single.select(F.col("__item").alias("product_a"), F.col("__n").alias("__a")), "product_a")
              .join(single.select(F.col("__item").alias("product_b"), F.col("__n").alias("__b")), "product_b"))
    ab = F.col("pair_count") / F.col("__a")
    return attach_row(j, total).select(
        "product_a", "product_b", "pair_count", (F.col("pair_count") / F.col("__all")).alias("support"),
        ab.alias("confidence_ab"), (F.col("pair_count") / F.col("__b")).alias("confidence_ba"),
        (ab / (F.col("__b") / F.col("__all"))).alias("lift"))


def offer_uplift(offers: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Each offer's sales against the same product's sales in the equally long period just before it.

    Sales within a period are a difference of two running totals, read at the period's
    ends. So a product with many sales and many overlapping offers costs one pass over
    its sales, split by hour, instead of one comparison per sale and offer.
    """
    valid = offers.where(F.col("end_time") >= F.col("start_time")).select("offer_id", "promotion_id", "product_id", "start_time", "end_time")
    sold = (lines.select("order_id", "product_id", "quantity", "total_price")
            .join(sale_orders(orders).select("order_id", F.col("created_at").alias("at")), "order_id")
            .select("product_id", "at", F.lit(1).alias("turn"), F.col("quantity").cast("long").alias("q"),
                    F.col("total_price").cast("decimal(22,2)").alias("s"), F.lit(None).cast("long").alias("offer_id"),
                    F.lit(None).cast("string").alias("mark")))
    # turn 0 reads the total before sales of the same instant, turn 2 the total after them
    marks = F.array(F.struct((F.col("start_time") - (F.col("end_time") - F.col("start_time"))).alias("at"), F.lit(0).alias("turn"), F.lit("base").alias("mark")),
                    F.struct(F.col("start_time").alias("at"), F.lit(0).alias("turn"), F.lit("start").alias("mark")),
                    F.struct(F.col("end_time").alias("at"), F.lit(2).alias("turn"), F.lit("end").alias("mark")))
    reads = (valid.select("offer_id", "product_id", F.explode(marks).alias("m"))
             .select("product_id", "m.at", "m.turn", F.lit(0).cast("long").alias("q"), F.lit(0).cast("decimal(22,2)").alias("s"),
                     "offer_id", "m.mark"))
    moves = sold.unionByName(reads).withColumn("hour", F.date_trunc("hour", "at"))
    inside = (Window.partitionBy("product_id", "hour").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("product_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (moves.groupBy("product_id", "hour").agg(F.sum("q").alias("hq"), F.sum("s").alias("hs"))
              .select("product_id", "hour", F.coalesce(F.sum("hq").over(earlier), F.lit(0)).alias("bq"),
                      F.coalesce(F.sum("hs").over(earlier), F.lit(0)).alias("bs")))
    totals = (moves.withColumns({"q": F.sum("q").over(inside), "s": F.sum("s").over(inside)}).where(F.col("mark").isNotNull())
              .join(before, ["product_id", "hour"]).select("offer_id", "mark", (F.col("q") + F.col("bq")).alias("q"), (F.col("s") + F.col("bs")).alias("s"))
              .groupBy("offer_id").agg(*[F.max(F.when(F.col("mark") == m, F.col(c))).alias(f"{m}_{c}") for m in ("base", "start", "end") for c in ("q", "s")]))
    quantity, base = F.col("end_q") - F.col("start_q"), F.col("start_q") - F.col("base_q")
    return valid.join(totals, "offer_id").select(
        "offer_id", "promotion_id", "product_id", quantity.alias("offer_quantity"),
        (F.col("end_s") - F.col("start_s")).cast("decimal(22,2)").alias("offer_sales"), base.alias("base_quantity"),
        (F.col("start_s") - F.col("base_s")).cast("decimal(22,2)").alias("base_sales"), growth_or_null(quantity, base).alias("uplift"))
