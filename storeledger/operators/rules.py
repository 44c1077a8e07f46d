"""Deterministic business rules applied to the tables as Spark jobs.

Time-range lookups (campaign windows, offers) are reduced to one row per day (and key)
before they meet the orders. The as-of price lookup is a segmented scan over the product's timeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scale import BLOCK_ROWS, split_busy_groups
from .dimensions import HOLIDAYS_2023, as_date, holiday_days, latest_version


def value_as_of(probes: DataFrame, log: DataFrame, key: str, probe_id: str, probe_time: str, log_time: str,
                log_order: str, value_cols: Sequence[str], rows: int = BLOCK_ROWS) -> DataFrame:
    """For each probe, the latest log row of the same key at or before the probe's time.

    Equal log times resolve to the higher ``log_order``. Probes and log rows are put in one order
    per key and day, and busy days are cut into blocks; the last log row of each block is carried
    into later ones, so a busy key is split across many tasks and no row is joined back. Adds
    ``__asof`` (a struct of ``value_cols`` plus the log time as ``changed_at``) to the probes.
    """
    packed = F.struct(*[F.col(c) for c in value_cols], F.col(log_time).alias("changed_at"))
    whole = F.struct(*probes.columns)
    entries = log.select(F.col(key).alias("__k"), F.col(log_time).alias("__t"), F.lit(0).alias("__kind"),
                         F.col(log_order).cast("long").alias("__ord"), packed.alias("__val"),
                         F.lit(None).cast(probes.select(whole.alias("row")).schema["row"].dataType).alias("__row"))
    asked = probes.select(F.col(key).alias("__k"), F.col(probe_time).alias("__t"), F.lit(1).alias("__kind"),
                          F.col(probe_id).cast("long").alias("__ord"), F.lit(None).cast(entries.schema["__val"].dataType).alias("__val"),
                          whole.alias("__row"))
    order, part = ["__t", "__kind", "__ord"], ["__k", "__day", "__block"]
    both = split_busy_groups(entries.unionByName(asked).withColumn("__day", F.to_date("__t")), part[:2], F.struct(*order), order, rows=rows)
    so_far = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = both.groupBy(*part).agg(F.max_by("__val", F.when(F.col("__kind") == 0, F.struct(*order))).alias("__last"))
    earlier = Window.partitionBy("__k").orderBy("__day", "__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*part, F.last("__last", ignorenulls=True).over(earlier).alias("__carry"))
    found = both.withColumn("__own", F.last("__val", ignorenulls=True).over(so_far)).where(F.col("__kind") == 1)
    return found.join(carry, part, "left").select("__row.*", F.coalesce("__own", "__carry").alias("__asof"))


def price_as_of_order(lines: DataFrame, price_history: DataFrame) -> DataFrame:
    """Each order line with the product's logged price in effect at the line's time."""
    probes = lines.select("detail_id", "product_id", F.col("created_at").alias("probe_time"), "original_price")
    found = value_as_of(probes, price_history, "product_id", "detail_id", "probe_time", "created_at", "history_id",
                        ["new_price"])
    price = F.col("__asof.new_price")
    return found.select("detail_id", "product_id", "probe_time", price.alias("logged_price"),
                        F.col("__asof.changed_at").alias("changed_at"),
                        (F.col("original_price") - price).cast("decimal(13,2)").alias("list_gap"))


def refresh_stock(snapshot: DataFrame, logs: DataFrame, products: DataFrame) -> DataFrame:
    """Recompute stock from the ledger for every product and compare with the snapshot.

    Types 1 and 3 add, 2 and 4 subtract; rows without a type or of unknown
    products are ignored. ``action`` is unchanged, updated or inserted; the
    result's ``(product_id, stock)`` is the merged snapshot.
    """
    signed = (F.when(F.col("change_type").isin(1, 3), F.col("change_quantity"))
               .when(F.col("change_type").isin(2, 4), -F.col("change_quantity")))
    prod = products.select("product_id").distinct()
    ledger = (logs.where(F.col("change_type").isNotNull()).join(prod, "product_id", "left_semi")
              .groupBy("product_id").agg(F.sum(signed).cast("long").alias("__stock")))
    snap = snapshot.select("product_id", F.col("stock").alias("previous_stock"), F.lit(True).alias("__had"))
    j = prod.join(ledger, "product_id", "left").join(snap, "product_id", "left")
    stock = F.coalesce("__stock", F.lit(0)).cast("long")
    action = (F.when(F.col("__had").isNull(), "inserted")
               .when(stock == F.col("previous_stock"), "unchanged").otherwise("updated"))
    return j.select("product_id", stock.alias("stock"), F.col("previous_stock").cast("int").alias("previous_stock"),
                    action.alias("action"))


def _window_days(df: DataFrame, start: str, end: str) -> F.Column:
    return F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end))))


def campaign_days(promotions: DataFrame) -> DataFrame:
    """The promotion that counts at every time of each day: one row per ``__day`` with its ``__spans``.

    Overlapping windows are cut where one starts or ends. Each span has its first instant in
    microseconds (``since``) and the lowest promotion running then, NULL if there is none.
    """
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time") + 1
    day, day_micros = F.unix_date("__day"), F.lit(86_400_000_000)
    valid = promotions.where(F.col("end_time") >= F.col("start_time"))
    clipped = (valid.select("promotion_id", start.alias("a"), end.alias("z"), _window_days(valid, "start_time", "end_time").alias("__day"))
               .select("__day", "promotion_id", F.greatest("a", day * day_micros).alias("a"), F.least("z", (day + 1) * day_micros).alias("z")))
    # promotions that run all day, most of them, come down to one row
    spans = clipped.groupBy("__day", "a", "z").agg(F.min("promotion_id").alias("promotion_id"))
    by_day = spans.groupBy("__day").agg(F.collect_list(F.struct("a", "z", "promotion_id")).alias("w"))
    cuts = F.array_distinct(F.concat(F.transform("w", lambda w: w["a"]), F.transform("w", lambda w: w["z"])))
    lowest = lambda at: F.array_min(F.transform(F.filter("w", lambda w: (w["a"] <= at) & (at < w["z"])), lambda w: w["promotion_id"]))
    return by_day.select("__day", F.transform(cuts, lambda at: F.struct(at.alias("since"), lowest(at).alias("promotion_id"))).alias("__spans"))


def tag_campaigns(orders: DataFrame, promotions: DataFrame, holidays=HOLIDAYS_2023) -> DataFrame:
    """Re-derive each order's source and promotion from the windows its time falls in.

    A promotion window contains the order when ``start <= created_at <= end``;
    the lowest such promotion wins, then a holiday day, then normal. An order meets the one
    row of its day, however many promotions run.
    """
    holiday = holiday_days(orders.sparkSession, "__day", holidays).withColumn("__holiday", F.lit(True))
    j = (orders.select("order_id", "created_at", F.to_date("created_at").alias("__day"), F.col("order_source").alias("stored_source"),
                       F.col("promotion_id").alias("__stored"))
         .join(campaign_days(promotions), "__day", "left").join(F.broadcast(holiday), "__day", "left")
         .withColumn("promotion_id", F.array_max(F.filter("__spans", lambda s: s["since"] <= F.unix_micros("created_at")))["promotion_id"]))
    source = (F.when(F.col("promotion_id").isNotNull(), "promotion")
               .when(F.col("__holiday"), "holiday").otherwise("normal"))
    return j.select("order_id", "created_at", "promotion_id", source.alias("order_source"), "stored_source",
                    (~(source.eqNullSafe(F.col("stored_source")) & F.col("promotion_id").eqNullSafe(F.col("__stored")))).alias("differs"))


def supplier_stability(suppliers: DataFrame, as_of="2023-12-31") -> DataFrame:
    """0.6 min(days of cooperation / 1825, 1) + 0.4 (credit - 60) / 40, to 2 places; NULL without start date or credit."""
    days = F.datediff(as_date(as_of), F.col("cooperation_start_date"))
    score = (F.lit(0.6) * F.least(days.cast("double") / 1825.0, F.lit(1.0))
             + F.lit(0.4) * (F.col("credit_score") - 60).cast("double") / 40.0)
    return latest_version(suppliers, "supplier_id").select(
        "supplier_id", days.cast("int").alias("cooperation_days"), "credit_score",
        F.when(days.isNotNull(), F.round(score, 2)).alias("stability"))


# Safety-stock factor by sales speed class.
STOCK_FACTORS = {"fast": "0.3", "normal": "0.4", "slow": "0.5"}


def stock_policy(products: DataFrame, factors: dict[str, str] = STOCK_FACTORS) -> DataFrame:
    """Safety and minimum stock = floor(stock x factor), reorder point = floor(1.5 x safety), max = 2 x stock."""
    factor = None
    for level, f in factors.items():
        cond = F.col("popularity_level") == level
        lit = F.lit(Decimal(f))
        factor = F.when(cond, lit) if factor is None else factor.when(cond, lit)
    safety = F.floor(F.col("stock") * factor).cast("int")
    known = factor.isNotNull()
    return products.select(
        "product_id", "popularity_level", "stock", safety.alias("safety_stock"), safety.alias("min_stock"),
        F.floor(F.lit(Decimal("1.5")) * safety).cast("int").alias("reorder_point"),
        F.when(known, F.col("stock") * 2).cast("int").alias("max_stock"))


def best_promotion(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Price each line at the lowest offer for its product active on the order date; list price if none.

    ``lines``: detail_id, product_id, order_date, quantity, list_price, paid_price.
    ``offers``: promotion_id, product_id, start_time, end_time, promotion_price.
    Windows include both end days. Discount = (list - paid) x quantity with the
    chosen price as paid.
    """
    valid = offers.where(F.col("end_time") >= F.col("start_time"))
    by_day = valid.select("promotion_id", "product_id", "promotion_price",
                          _window_days(valid, "start_time", "end_time").alias("order_date"))
    # one best offer per product and day, so a line meets one row however many offers overlap
    best = by_day.groupBy("product_id", "order_date").agg(F.min(F.struct("promotion_price", "promotion_id")).alias("__best"))
    j = lines.join(best, ["product_id", "order_date"], "left")
    price = F.coalesce(F.col("__best.promotion_price"), F.col("list_price"))
    return j.select("detail_id", "product_id", "order_date", "quantity", "list_price",
                    F.col("__best.promotion_id").alias("promotion_id"),
                    price.alias("best_price"), ((F.col("list_price") - price) * F.col("quantity")).alias("discount"))
