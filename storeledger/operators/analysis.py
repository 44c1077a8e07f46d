"""Analysis queries behind the dashboards: sales, products, regions, customers and stock.

A sale is an order with status 1, 2 or 3; sales are ``actual_amount`` unless a
query says otherwise. Ranges include both ends. Global computations stay
distributed: quantile cut points come from a range-partitioned sort (or
mergeable sketches), cumulative shares from per-partition offsets, and top-n
reports from a bounded top-k.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import attach_row, growth_or_null, ladder, ratio_or_null, ratio_or_zero, rnd
from ..functions.scale import approx_quantiles, exact_quantiles, global_running_sum
from ..session import cut_lineage
from .dimensions import as_date

SALE_STATUSES = (1, 2, 3)
QUINTILES = (0.2, 0.4, 0.6, 0.8)


def sale_orders(orders: DataFrame, start=None, end=None) -> DataFrame:
    o = orders.where(F.col("order_status").isin(*SALE_STATUSES))
    d = F.to_date("created_at")
    if start is not None:
        o = o.where(d >= as_date(start))
    if end is not None:
        o = o.where(d <= as_date(end))
    return o


def _period_start(grain: str, ts: F.Column) -> F.Column:
    unit = {"day": "day", "week": "week", "month": "month", "quarter": "quarter", "year": "year"}[grain]
    return F.to_date(F.date_trunc(unit, ts))


def _shift(grain: str, d: F.Column, back: int) -> F.Column:
    if grain == "day":
        return F.date_sub(d, back)
    if grain == "week":
        return F.date_sub(d, 7 * back)
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    return F.add_months(d, -months * back)


def _year_back(grain: str, d: F.Column) -> F.Column:
    return F.date_sub(d, 364) if grain == "week" else F.add_months(d, -12)


def sales_trend(orders: DataFrame, grain: str = "day") -> DataFrame:
    """Sales per calendar period with growth on the previous period and the same period a year before."""
    per = (sale_orders(orders).groupBy(_period_start(grain, F.col("created_at")).alias("period_start"))
           .agg(F.sum("actual_amount").alias("sales"), F.count(F.lit(1)).alias("order_count"),
                F.countDistinct("user_id").alias("buyer_count")))
    prev = per.select(F.col("period_start").alias("__p"), F.col("sales").alias("__prev"))
    yoy = per.select(F.col("period_start").alias("__y"), F.col("sales").alias("__yoy"))
    j = (per.join(prev, _shift(grain, F.col("period_start"), 1) == F.col("__p"), "left")
            .join(yoy, _year_back(grain, F.col("period_start")) == F.col("__y"), "left"))
    return j.select("period_start", "sales", "order_count", "buyer_count",
                    ratio_or_zero("sales", "order_count").alias("avg_order_value"),
                    rnd(growth_or_null("sales", "__prev"), 4).alias("pop_growth"),
                    rnd(growth_or_null("sales", "__yoy"), 4).alias("yoy_growth"))


def sales_period_summary(orders: DataFrame, clean_events: DataFrame, start="2023-12-02", end="2023-12-31") -> DataFrame:
    """Range totals against the range of equal length just before, with click-to-order conversion."""
    lo, hi = as_date(start), as_date(end)
    length = F.datediff(hi, lo) + 1
    plo, phi = F.date_sub(lo, length), F.date_sub(lo, 1)
    d = F.to_date("created_at")
    period = F.when(d.between(lo, hi), "current").when(d.between(plo, phi), "previous")
    o = (sale_orders(orders).withColumn("period", period).where(F.col("period").isNotNull())
         .groupBy("period").agg(F.sum("actual_amount").alias("sales"), F.count(F.lit(1)).alias("order_count"),
                                F.countDistinct("user_id").alias("buyer_count")))
    ed = F.to_date("event_time")
    e = (clean_events.withColumn("period", F.when(ed.between(lo, hi), "current").when(ed.between(plo, phi), "previous"))
         .where(F.col("period").isNotNull())
         .groupBy("period").agg(F.countDistinct("user_id").alias("__active"),
                                F.countDistinct(F.when(F.col("behavior_type") == "order", F.col("user_id"))).alias("__buyers")))
    spark = orders.sparkSession
    periods = spark.createDataFrame([("current",), ("previous",)], "period string")
    j = (periods.join(o, "period", "left").join(e, "period", "left")
         .withColumn("period_start", F.when(F.col("period") == "current", lo).otherwise(plo))
         .withColumn("period_end", F.when(F.col("period") == "current", hi).otherwise(phi))
         .withColumn("sales", F.coalesce("sales", F.lit(0)).cast("decimal(22,2)"))
         .withColumn("order_count", F.coalesce("order_count", F.lit(0)).cast("long"))
         .withColumn("buyer_count", F.coalesce("buyer_count", F.lit(0)).cast("long")))
    prev = j.where(F.col("period") == "previous").select(F.col("sales").alias("__ps"), F.col("order_count").alias("__po"))
    j = attach_row(j, prev)  # one row on the right
    cur = F.col("period") == "current"
    return j.select("period", "period_start", "period_end", "sales", "order_count", "buyer_count",
                    ratio_or_zero("sales", "order_count").alias("avg_order_value"),
                    rnd(ratio_or_zero("__buyers", "__active"), 4).alias("conversion_rate"),
                    F.when(cur, rnd(growth_or_null("sales", "__ps"), 4)).alias("sales_growth"),
                    F.when(cur, rnd(growth_or_null("order_count", "__po"), 4)).alias("order_growth"))


def weekday_comparison(orders: DataFrame, week="2023-12-25") -> DataFrame:
    """Monday-to-Sunday sales of a week against the same weekdays a week before."""
    monday = as_date(week)
    spark = orders.sparkSession
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("day_of_week"))
    days = days.withColumn("day_date", F.date_add(monday, F.col("day_of_week") - 1))
    daily = (sale_orders(orders, F.date_sub(monday, 7), F.date_add(monday, 6))
             .groupBy(F.to_date("created_at").alias("d")).agg(F.sum("actual_amount").alias("s")))
    this = daily.select(F.col("d").alias("day_date"), F.col("s").alias("__this"))
    last = daily.select(F.date_add(F.col("d"), 7).alias("day_date"), F.col("s").alias("__last"))
    j = days.join(this, "day_date", "left").join(last, "day_date", "left")
    return j.select("day_of_week", "day_date",
                    F.coalesce("__this", F.lit(0)).cast("decimal(22,2)").alias("this_week_sales"),
                    F.coalesce("__last", F.lit(0)).cast("decimal(22,2)").alias("last_week_sales"),
                    rnd(growth_or_null(F.coalesce("__this", F.lit(0)), F.coalesce("__last", F.lit(0))), 4).alias("growth"))


def hourly_sales(orders: DataFrame, start="2023-12-02", end="2023-12-31") -> DataFrame:
    """Sales and orders for each of the 24 UTC hours over a range, with each hour's share."""
    spark = orders.sparkSession
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    per = (sale_orders(orders, start, end).groupBy(F.hour("created_at").alias("hour"))
           .agg(F.sum("actual_amount").alias("__s"), F.count(F.lit(1)).alias("__n")))
    total = per.agg(F.sum("__s").alias("__total"))
    j = attach_row(hours.join(per, "hour", "left"), total)
    return j.select("hour", F.coalesce("__s", F.lit(0)).cast("decimal(22,2)").alias("sales"),
                    F.coalesce("__n", F.lit(0)).cast("long").alias("order_count"),
                    rnd(ratio_or_zero(F.coalesce("__s", F.lit(0)), "__total"), 4).alias("share"))


def sales_mix(orders: DataFrame, lines: DataFrame, dim_product: DataFrame, start="2023-12-02",
              end="2023-12-31") -> DataFrame:
    """Sales, orders and share by channel, by region (order amounts) and by category (line amounts)."""
    o = sale_orders(orders, start, end)
    channel = o.groupBy(F.col("order_source").alias("value")).agg(
        F.sum("actual_amount").alias("sales"), F.countDistinct("order_id").alias("order_count")
    ).withColumn("breakdown", F.lit("channel"))
    region = o.groupBy(F.col("region").alias("value")).agg(
        F.sum("actual_amount").alias("sales"), F.countDistinct("order_id").alias("order_count")
    ).withColumn("breakdown", F.lit("region"))
    cat = (lines.select("order_id", "product_id", "total_price").join(o.select("order_id"), "order_id")
           .join(dim_product.select("product_id", "category_name"), "product_id", "left")
           .groupBy(F.col("category_name").alias("value"))
           .agg(F.sum("total_price").alias("sales"), F.countDistinct("order_id").alias("order_count"))
           .withColumn("breakdown", F.lit("category")))
    allrows = channel.unionByName(region).unionByName(cat)
    totals = allrows.groupBy("breakdown").agg(F.sum("sales").alias("__t"))
    j = allrows.join(F.broadcast(totals), "breakdown")
    return j.select("breakdown", "value", F.col("sales").cast("decimal(22,2)").alias("sales"), "order_count",
                    rnd(ratio_or_zero("sales", "__t"), 4).alias("share"))


def _sale_lines(lines: DataFrame, orders: DataFrame, start, end) -> DataFrame:
    return lines.join(sale_orders(orders, start, end).select("order_id", "user_id"), "order_id")


def top_products(lines: DataFrame, orders: DataFrame, products: DataFrame, start="2023-12-02", end="2023-12-31",
                 n: int = 10, by: str = "amount", category_id=None) -> DataFrame:
    """Top ``n`` products by sales amount or quantity (a bounded top-k), ties by product id."""
    sl = _sale_lines(lines, orders, start, end)
    prod = products.select("product_id", "product_name", "category_id")
    if category_id is not None:
        sl = sl.join(prod.where(F.col("category_id") == F.lit(category_id)).select("product_id"), "product_id", "left_semi")
    per = (sl.groupBy("product_id")
           .agg(F.sum("total_price").alias("amount"), F.sum("quantity").cast("long").alias("quantity"),
                F.countDistinct("order_id").alias("order_count")))
    measure = "amount" if by == "amount" else "quantity"
    top = per.orderBy(F.col(measure).desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col(measure).desc(), F.col("product_id").asc())  # at most n rows
    return (top.join(prod, "product_id", "left")
               .select(F.row_number().over(w).alias("rank_num"), "product_id", "product_name",
                       F.col("amount").cast("decimal(22,2)").alias("amount"), "quantity", "order_count",
                       ratio_or_zero("amount", "quantity").alias("avg_price")))


def product_profit(lines: DataFrame, orders: DataFrame, products: DataFrame, start="2023-12-02", end="2023-12-31",
                   cost_ratio: float = 0.6) -> DataFrame:
    """Per product and overall (``product_id`` NULL): sales, cost at a share of list price, profit, margin."""
    sl = _sale_lines(lines, orders, start, end).join(products.select("product_id", "price"), "product_id")
    cost = F.lit(Decimal(str(cost_ratio))) * F.col("price") * F.col("quantity")
    agg = (sl.rollup("product_id")
           .agg(F.sum("total_price").alias("__sales"), F.sum("quantity").cast("long").alias("quantity"),
                F.sum(cost).alias("__cost")))
    profit = F.col("__sales") - F.col("__cost")
    return agg.select("product_id", rnd("__sales", 2).alias("sales"), "quantity", rnd("__cost", 2).alias("cost"),
                      rnd(profit, 2).alias("profit"), rnd(ratio_or_null(profit, "__sales"), 4).alias("margin"),
                      rnd(ratio_or_zero("__sales", "quantity"), 2).alias("avg_price"))


def product_daily_trend(lines: DataFrame, orders: DataFrame, products: DataFrame, start="2023-12-02",
                        end="2023-12-31", category_id=None) -> DataFrame:
    """Daily sales, quantity and orders for every day of a range; empty days are zero."""
    lo, hi = as_date(start), as_date(end)
    o = sale_orders(orders, start, end).select("order_id", F.to_date("created_at").alias("day"))
    sl = lines.select("order_id", "product_id", "total_price", "quantity").join(o, "order_id")
    if category_id is not None:
        keep = products.where(F.col("category_id") == F.lit(category_id)).select("product_id")
        sl = sl.join(keep, "product_id", "left_semi")
    per = sl.groupBy("day").agg(F.sum("total_price").alias("__s"), F.sum("quantity").alias("__q"),
                                F.countDistinct("order_id").alias("__n"))
    days = orders.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    j = days.join(per, "day", "left")
    return j.select("day", F.coalesce("__s", F.lit(0)).cast("decimal(22,2)").alias("sales"),
                    F.coalesce("__q", F.lit(0)).cast("long").alias("quantity"),
                    F.coalesce("__n", F.lit(0)).cast("long").alias("order_count"))


def _place_rollup(o: DataFrame) -> DataFrame:
    agg = (o.rollup("region", "city")
           .agg(F.sum("actual_amount").alias("sales"), F.count(F.lit(1)).alias("order_count"),
                F.countDistinct("user_id").alias("buyer_count"), F.grouping_id().alias("__g")))
    return (agg.where(F.col("__g") < 3)
               .withColumn("level", F.when(F.col("__g") == 0, "city").otherwise("region")))


def region_sales(orders: DataFrame, dim_user: DataFrame, start="2023-01-01", end="2023-12-31") -> DataFrame:
    """Sales by region and city with region subtotals, year-on-year growth, density and buyer penetration."""
    cur = _place_rollup(sale_orders(orders, start, end))
    prev = _place_rollup(sale_orders(orders, F.add_months(as_date(start), -12), F.add_months(as_date(end), -12))).select(
        "level", F.col("region").alias("__r"), F.col("city").alias("__c"), F.col("sales").alias("__prev"))
    users = (dim_user.rollup("region", "city").agg(F.count(F.lit(1)).alias("__users"), F.grouping_id().alias("__g"))
             .where(F.col("__g") < 3).withColumn("level", F.when(F.col("__g") == 0, "city").otherwise("region"))
             .select("level", F.col("region").alias("__ur"), F.col("city").alias("__uc"), "__users"))
    cities = (cur.where(F.col("level") == "city").groupBy("region").agg(F.count(F.lit(1)).alias("__cities"))
              .select(F.col("region").alias("__dr"), "__cities"))
    j = (cur.join(prev, (cur.level == prev.level) & cur.region.eqNullSafe(prev.__r) & cur.city.eqNullSafe(prev.__c), "left")
            .drop(prev.level)
            .join(users, (cur.level == users.level) & cur.region.eqNullSafe(users.__ur) & cur.city.eqNullSafe(users.__uc), "left")
            .drop(users.level)
            .join(cities, cur.region.eqNullSafe(cities.__dr), "left"))
    return j.select("level", "region", "city", F.col("sales").cast("decimal(22,2)").alias("sales"), "order_count",
                    "buyer_count", ratio_or_zero("sales", "order_count").alias("avg_order_value"),
                    rnd(growth_or_null("sales", "__prev"), 4).alias("yoy_growth"),
                    rnd(ratio_or_zero("buyer_count", "__users"), 4).alias("penetration"),
                    F.when(F.col("level") == "region", ratio_or_zero("sales", "__cities")).alias("density"))


def top_regions(region_rows: DataFrame, n: int = 10, by: str = "sales") -> DataFrame:
    """Top ``n`` cities by sales or by year-on-year growth (NULL growth last); ties by region, city."""
    measure = F.col("sales") if by == "sales" else F.col("yoy_growth")
    order = [measure.desc_nulls_last(), F.col("region").asc_nulls_last(), F.col("city").asc_nulls_last()]
    top = region_rows.where(F.col("level") == "city").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank_num"), "region", "city", "sales",
                      "yoy_growth")


def region_seasonality(orders: DataFrame, year: int = 2023) -> DataFrame:
    """Region by month-of-year sales matrix for one year (a pivot over twelve fixed months)."""
    o = sale_orders(orders).where(F.year("created_at") == year)
    p = (o.withColumn("__m", F.month("created_at"))
          .groupBy("region").pivot("__m", list(range(1, 13))).agg(F.sum("actual_amount")))
    months = [F.coalesce(F.col(str(m)), F.lit(0)).cast("decimal(22,2)").alias(f"m{m:02d}") for m in range(1, 13)]
    out = p.select("region", *months)
    return out.withColumn("total", sum((F.col(f"m{m:02d}") for m in range(1, 13)), F.lit(0)).cast("decimal(22,2)"))


# ---- customers --------------------------------------------------------------

def _cut_row(cuts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row holding each measure's sorted cut points as an array (a handful of values)."""
    arrays = cuts.groupBy("measure").agg(F.array_sort(F.collect_list("cut")).alias("cuts"))
    return arrays.groupBy().pivot("measure", list(measures)).agg(F.first("cuts"))


def _score_higher(value: str, cuts: str) -> F.Column:
    return (F.lit(1) + F.size(F.filter(F.coalesce(F.col(cuts), F.array().cast("array<double>")),
                                       lambda c: c < F.col(value).cast("double")))).cast("int")


def _score_lower(value: str, cuts: str) -> F.Column:
    return (F.lit(1) + F.size(F.filter(F.coalesce(F.col(cuts), F.array().cast("array<double>")),
                                       lambda c: c > F.col(value).cast("double")))).cast("int")


def customer_rfm(orders: DataFrame, dim_user: DataFrame, as_of="2023-12-31", approximate: bool = False,
                 accuracy: int = 1000) -> DataFrame:
    """Recency, frequency and spend per buyer over the year to ``as_of``, scored 1-5 by quintile cut points.

    Exact cut points come from one distributed sort of all three measures;
    ``approximate`` uses mergeable percentile sketches instead (rank error at
    most N / ``accuracy``).
    """
    day = as_date(as_of)
    o = sale_orders(orders, F.date_sub(day, 364), day)
    per = (o.groupBy("user_id")
           .agg(F.max("created_at").alias("last_order"), F.min("created_at").alias("first_order"),
                F.count(F.lit(1)).alias("frequency"), F.sum("actual_amount").alias("monetary"))
           .withColumn("recency_days", F.datediff(day, F.to_date("last_order")).cast("int")))
    measures = ["recency_days", "frequency", "monetary"]
    cuts = (approx_quantiles(per, measures, QUINTILES, accuracy) if approximate
            else exact_quantiles(per, measures, QUINTILES))
    row = _cut_row(cuts, measures).select(*[F.col(m).alias(f"__c_{m}") for m in measures])
    s = attach_row(per, row)
    s = (s.withColumn("r_score", _score_lower("recency_days", "__c_recency_days"))
          .withColumn("f_score", _score_higher("frequency", "__c_frequency"))
          .withColumn("m_score", _score_higher("monetary", "__c_monetary")))
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = ladder([((r >= 4) & (f >= 4) & (m >= 4), F.lit("high_value")),
                      ((r >= 4) & (m >= 4), F.lit("high_potential")),
                      (f >= 4, F.lit("loyal")),
                      ((r <= 2) & (f <= 2) & (m <= 2), F.lit("lapsed"))], F.lit("general"))
    s = s.join(dim_user.select("user_id", "region"), "user_id", "left")
    return s.select("user_id", "region", "recency_days", "frequency",
                    F.col("monetary").cast("decimal(22,2)").alias("monetary"),
                    ratio_or_zero("monetary", "frequency").alias("avg_order_value"), "first_order", "last_order",
                    "r_score", "f_score", "m_score", segment.alias("segment"))


RECENCY_BANDS = ("<=7", "<=30", "<=60", "<=180", "<=365", ">365")
FREQUENCY_BANDS = ("1", "<=3", "<=6", "<=10", "<=20", ">20")
MONETARY_BANDS = ("<500", "<1000", "<3000", "<5000", "<10000", ">=10000")


def rfm_distributions(rfm: DataFrame) -> DataFrame:
    """Buyer counts per segment, region, region x segment and recency, frequency and spend band.

    One aggregate with grouping sets covers all six breakdowns in a single pass;
    the fixed band lists are joined in so empty bands show 0.
    """
    rd, fq, mo = F.col("recency_days"), F.col("frequency"), F.col("monetary")
    banded = rfm.select(
        "segment", "region",
        ladder([(rd <= 7, F.lit("<=7")), (rd <= 30, F.lit("<=30")), (rd <= 60, F.lit("<=60")),
                (rd <= 180, F.lit("<=180")), (rd <= 365, F.lit("<=365"))], F.lit(">365")).alias("rband"),
        ladder([(fq == 1, F.lit("1")), (fq <= 3, F.lit("<=3")), (fq <= 6, F.lit("<=6")), (fq <= 10, F.lit("<=10")),
                (fq <= 20, F.lit("<=20"))], F.lit(">20")).alias("fband"),
        ladder([(mo < 500, F.lit("<500")), (mo < 1000, F.lit("<1000")), (mo < 3000, F.lit("<3000")),
                (mo < 5000, F.lit("<5000")), (mo < 10000, F.lit("<10000"))], F.lit(">=10000")).alias("mband"))
    sets = [["segment"], ["region"], ["region", "segment"], ["rband"], ["fband"], ["mband"]]
    g = banded.groupingSets(sets, "segment", "region", "rband", "fband", "mband").agg(
        F.count(F.lit(1)).alias("customer_count"), F.grouping_id().alias("__g"))
    # grouping_id bits, most significant first: segment, region, rband, fband, mband
    gid = {("segment",): 0b01111, ("region",): 0b10111, ("region", "segment"): 0b00111,
           ("rband",): 0b11011, ("fband",): 0b11101, ("mband",): 0b11110}
    breakdown = ladder([(F.col("__g") == gid[("segment",)], F.lit("segment")),
                        (F.col("__g") == gid[("region",)], F.lit("region")),
                        (F.col("__g") == gid[("region", "segment")], F.lit("region_segment")),
                        (F.col("__g") == gid[("rband",)], F.lit("recency")),
                        (F.col("__g") == gid[("fband",)], F.lit("frequency"))], F.lit("monetary"))
    label1 = ladder([(F.col("__g") == gid[("segment",)], F.col("segment")),
                     (F.col("__g") == gid[("rband",)], F.col("rband")),
                     (F.col("__g") == gid[("fband",)], F.col("fband")),
                     (F.col("__g") == gid[("mband",)], F.col("mband"))], F.col("region"))
    label2 = F.when(F.col("__g") == gid[("region", "segment")], F.col("segment"))
    counted = g.select(breakdown.alias("breakdown"), label1.alias("label1"), label2.alias("label2"), "customer_count")
    spark = rfm.sparkSession
    bands = spark.createDataFrame(
        [("recency", b) for b in RECENCY_BANDS] + [("frequency", b) for b in FREQUENCY_BANDS]
        + [("monetary", b) for b in MONETARY_BANDS], "breakdown string, label1 string")
    banded_rows = (bands.join(counted.where(F.col("breakdown").isin("recency", "frequency", "monetary")),
                              ["breakdown", "label1"], "left")
                        .select("breakdown", "label1", F.lit(None).cast("string").alias("label2"),
                                F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count")))
    others = counted.where(F.col("breakdown").isin("segment", "region", "region_segment"))
    return others.unionByName(banded_rows)


def user_value_layers(orders: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Six 1-5 scores per buyer over all history, their mean and a tier (high >= 4, medium >= 2.5)."""
    day = as_date(as_of)
    o = sale_orders(orders, None, day)
    d = F.to_date("created_at")
    recent = F.when(d.between(F.date_sub(day, 179), day), F.col("actual_amount"))
    before = F.when(d.between(F.date_sub(day, 359), F.date_sub(day, 180)), F.col("actual_amount"))
    per = (o.groupBy("user_id")
           .agg(F.datediff(day, F.to_date(F.max("created_at"))).alias("recency_days"),
                F.count(F.lit(1)).alias("frequency"), F.sum("actual_amount").alias("monetary"),
                F.stddev_pop(F.col("actual_amount").cast("double")).alias("__sd"),
                F.coalesce(F.sum(recent), F.lit(0)).alias("__recent"),
                F.coalesce(F.sum(before), F.lit(0)).alias("__before")))
    mean = F.col("monetary").cast("double") / F.col("frequency")
    per = (per.withColumn("avg_order_value", mean)
              .withColumn("variation", F.when(F.col("frequency") == 1, F.lit(0.0)).when(mean != 0, F.col("__sd") / mean))
              .withColumn("growth", growth_or_null("__recent", "__before")))
    higher = ["frequency", "monetary", "avg_order_value", "growth"]
    lower = ["recency_days", "variation"]
    measures = lower + higher
    per = cut_lineage(per)  # cut points and scores compare the very same values
    row = _cut_row(exact_quantiles(per, measures, QUINTILES), measures).select(
        *[F.col(m).alias(f"__c_{m}") for m in measures])
    s = attach_row(per, row)

    def score(m: str, low: bool) -> F.Column:
        sc = _score_lower(m, f"__c_{m}") if low else _score_higher(m, f"__c_{m}")
        return F.when(F.col(m).isNull(), F.lit(1)).otherwise(sc).cast("int")

    s = s.select("user_id", score("recency_days", True).alias("recency_score"),
                 score("frequency", False).alias("frequency_score"), score("monetary", False).alias("monetary_score"),
                 score("avg_order_value", False).alias("order_value_score"),
                 score("variation", True).alias("stability_score"), score("growth", False).alias("growth_score"))
    total = sum((F.col(c) for c in ("recency_score", "frequency_score", "monetary_score", "order_value_score",
                                    "stability_score", "growth_score")), F.lit(0)).cast("double") / 6
    s = s.withColumn("total_score", rnd(total, 2))
    return s.withColumn("tier", F.when(F.col("total_score") >= 4, "high").when(F.col("total_score") >= 2.5, "medium")
                        .otherwise("low"))


def churn_warning(orders: DataFrame, as_of="2023-12-31", cycle_default: float = 30.0) -> DataFrame:
    """Per buyer: inactivity, order cycle, risk = min(1, inactive / (3 x cycle)) and a level."""
    day = as_date(as_of)
    per = (sale_orders(orders, None, day).groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("order_count"), F.min("created_at").alias("first_order_time"),
                F.max("created_at").alias("last_order_time")))
    span = F.datediff(F.to_date("last_order_time"), F.to_date("first_order_time")).cast("double")
    per = (per.withColumn("inactive_days", F.datediff(day, F.to_date("last_order_time")).cast("int"))
              .withColumn("avg_cycle_days", F.when(F.col("order_count") > 1, span / (F.col("order_count") - 1))))
    cycle = F.when(F.col("avg_cycle_days").isNull() | (F.col("avg_cycle_days") == 0), F.lit(cycle_default)) \
             .otherwise(F.col("avg_cycle_days"))
    risk = rnd(F.least(F.lit(1.0), F.col("inactive_days") / (F.lit(3.0) * cycle)), 4)
    return per.select("user_id", "order_count", "first_order_time", "last_order_time", "inactive_days",
                      "avg_cycle_days", risk.alias("risk"),
                      F.when(risk >= 0.7, "high").when(risk >= 0.4, "medium").otherwise("low").alias("risk_level"))


# ---- stock --------------------------------------------------------------------

def daily_dashboard(orders: DataFrame, balance_on_day: DataFrame, day="2023-12-31") -> DataFrame:
    """One row for a day: sales with YoY and day-on-day change, orders, buyers, stock units and products."""
    d0 = as_date(day)
    d1, dy = F.date_sub(d0, 1), F.add_months(d0, -12)
    od = F.to_date("created_at")
    o = sale_orders(orders).where((od == d0) | (od == d1) | (od == dy))

    def on(d):
        return od == d

    agg = o.agg(
        F.sum(F.when(on(d0), F.col("actual_amount"))).alias("__s0"),
        F.sum(F.when(on(d1), F.col("actual_amount"))).alias("__s1"),
        F.sum(F.when(on(dy), F.col("actual_amount"))).alias("__sy"),
        F.count(F.when(on(d0), 1)).alias("order_count"), F.count(F.when(on(d1), 1)).alias("__o1"),
        F.countDistinct(F.when(on(d0), F.col("user_id"))).alias("buyer_count"),
        F.countDistinct(F.when(on(d1), F.col("user_id"))).alias("__b1"))
    stock = balance_on_day.where(F.col("dt") == d0).agg(
        F.coalesce(F.sum("closing_stock"), F.lit(0)).cast("long").alias("stock_units"),
        F.count(F.lit(1)).alias("stocked_products"))
    j = attach_row(agg, stock)  # two one-row frames
    s0, s1, sy = (F.coalesce(F.col(c), F.lit(0)) for c in ("__s0", "__s1", "__sy"))
    return j.select(d0.alias("day"), s0.cast("decimal(22,2)").alias("sales"),
                    rnd(growth_or_null(s0, sy), 4).alias("sales_yoy"), rnd(growth_or_null(s0, s1), 4).alias("sales_dod"),
                    "order_count", rnd(growth_or_null("order_count", "__o1"), 4).alias("order_dod"),
                    ratio_or_zero(s0, "order_count").alias("avg_order_value"), "buyer_count",
                    rnd(growth_or_null("buyer_count", "__b1"), 4).alias("buyer_dod"),
                    ratio_or_zero(s0, "buyer_count").alias("sales_per_buyer"), "stock_units", "stocked_products")


def purchase_vs_sales(purchase_lines: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame,
                      start="2022-01-01", end="2023-12-31") -> DataFrame:
    """Per category: purchase spend, sales and their difference (full outer join of two aggregates)."""
    lo, hi = as_date(start), as_date(end)
    pur = (purchase_lines.where(F.col("purchase_date").between(lo, hi))
           .groupBy(F.col("category_id").alias("__pc")).agg(F.sum("amount").alias("__p")))
    sl = _sale_lines(lines, orders, start, end).join(products.select("product_id", "category_id"), "product_id", "left")
    sal = sl.groupBy(F.col("category_id").alias("__sc")).agg(F.sum("total_price").alias("__s"))
    j = pur.join(sal, F.col("__pc").eqNullSafe(F.col("__sc")), "full")
    p = F.coalesce("__p", F.lit(0)).cast("decimal(33,2)")
    s = F.coalesce("__s", F.lit(0)).cast("decimal(22,2)")
    return j.select(F.coalesce("__pc", "__sc").alias("category_id"), p.alias("purchases"),
                    s.alias("sales"), (s - p).cast("decimal(34,2)").alias("gross_profit"))


def stock_summary(balance_on_day: DataFrame, products: DataFrame, day="2023-12-31") -> DataFrame:
    """Stock position on a day overall and per category, with value shares."""
    b = (balance_on_day.where(F.col("dt") == as_date(day))
         .join(products.select("product_id", "category_id", "price"), "product_id"))
    st = F.col("closing_stock")
    g = (b.rollup("category_id")
         .agg(F.count(F.lit(1)).alias("product_count"), F.sum(st).cast("long").alias("stock_units"),
              F.sum(st * F.col("price")).cast("decimal(38,2)").alias("stock_value"),
              F.count(F.when(st <= F.col("safety_stock"), 1)).alias("low_count"),
              F.count(F.when(st >= F.col("max_stock"), 1)).alias("overstock_count"),
              F.grouping_id().alias("__g")))
    total = g.where(F.col("__g") == 1).select(F.col("stock_value").alias("__t"))
    j = attach_row(g, total)  # the total is one row
    return j.select(F.when(F.col("__g") == 1, "total").otherwise("category").alias("level"), "category_id",
                    "product_count", "stock_units", "stock_value", "low_count", "overstock_count",
                    F.when(F.col("__g") == 1, F.lit(1.0)).otherwise(rnd(ratio_or_zero("stock_value", "__t"), 4))
                     .alias("value_share"))


def value_turnover(balance: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame,
                   category_roots: DataFrame, as_of="2023-12-31", cost_ratio: float = 0.6,
                   benchmarks: dict[str, float] | None = None, default_benchmark: float = 4.0) -> DataFrame:
    """Per product over the year to ``as_of``: cost of goods sold against mean stock value, and a status.

    ``category_roots`` maps ``category_id`` to its root category name; the
    benchmark annual rate is looked up by that name.
    """
    day = as_date(as_of)
    lo = F.date_sub(day, 364)
    ratio = F.lit(Decimal(str(cost_ratio)))
    prod = products.select("product_id", "category_id", (ratio * F.col("price")).alias("__unit"))
    cogs = (_sale_lines(lines, orders, lo, day).join(prod, "product_id")
            .groupBy("product_id").agg(F.sum(F.col("quantity") * F.col("__unit")).alias("__cogs")))
    stock = (balance.where(F.col("dt").between(lo, day)).join(prod, "product_id")
             .groupBy("product_id", "category_id")
             .agg((F.sum(F.col("closing_stock") * F.col("__unit")).cast("double") / F.count(F.lit(1))).alias("avg_stock_value")))
    bench_rows = [(k, float(v)) for k, v in (benchmarks or {}).items()]
    spark = balance.sparkSession
    bench = spark.createDataFrame(bench_rows, "root_name string, benchmark double")
    roots = category_roots.join(F.broadcast(bench), "root_name", "left").select(
        "category_id", F.coalesce("benchmark", F.lit(float(default_benchmark))).alias("benchmark"))
    j = stock.join(cogs, "product_id", "left").join(F.broadcast(roots), "category_id", "left")
    c = F.coalesce(F.col("__cogs"), F.lit(0)).cast("double")
    rate = F.when(F.col("avg_stock_value") > 0, c / F.col("avg_stock_value"))
    j = j.withColumn("cogs", c).withColumn("turnover_rate", rate).withColumn(
        "benchmark", F.coalesce("benchmark", F.lit(float(default_benchmark))))
    r, b = F.col("turnover_rate"), F.col("benchmark")
    status = ladder([(r.isNull(), F.lit("stagnant")), (r < b * 0.7, F.lit("stagnant")), (r < b * 0.9, F.lit("too_high")),
                     (r > b * 1.2, F.lit("too_low"))], F.lit("normal"))
    return j.select("product_id", "category_id", "cogs", "avg_stock_value", "turnover_rate",
                    F.when(r != 0, F.round(F.lit(365.0) / r)).cast("int").alias("turnover_days"), "benchmark",
                    status.alias("status"))


def turnover_overview(value_rows: DataFrame) -> DataFrame:
    """Mean rate and days, stock value and stagnant products: overall and per category."""
    g = (value_rows.rollup("category_id")
         .agg(F.count(F.lit(1)).alias("product_count"), F.avg("turnover_rate").alias("__r"),
              F.avg("turnover_days").alias("__d"), F.sum("avg_stock_value").alias("stock_value"),
              F.count(F.when(F.col("status") == "stagnant", 1)).alias("stagnant_count"), F.grouping_id().alias("__g")))
    return g.select(F.when(F.col("__g") == 1, "total").otherwise("category").alias("level"), "category_id",
                    "product_count", rnd("__r", 2).alias("avg_turnover_rate"), rnd("__d", 2).alias("avg_turnover_days"),
                    "stock_value", "stagnant_count")


def abc_stock_classes(balance_on_day: DataFrame, products: DataFrame, day="2023-12-31",
                      cuts: tuple[float, float] = (0.8, 0.95)) -> DataFrame:
    """ABC classes by stock value on a day from the running share of value before each product."""
    b = (balance_on_day.where(F.col("dt") == as_date(day))
         .join(products.select("product_id", "price"), "product_id")
         .select("product_id", (F.greatest(F.col("closing_stock"), F.lit(0)) * F.col("price"))
                 .cast("decimal(38,2)").alias("stock_value")))
    total = b.agg(F.sum("stock_value").alias("__t"))
    run = global_running_sum(b, [F.col("stock_value").desc(), F.col("product_id").asc()],
                             ["stock_value", "product_id"], "stock_value", "__run")
    j = attach_row(run, total)  # one row
    share = ratio_or_zero("__run", "__t")
    before = ratio_or_zero(F.col("__run") - F.col("stock_value"), "__t")
    a, bb = cuts
    return j.select("product_id", "stock_value", rnd(share, 6).alias("cum_share"),
                    F.when(before < a, "A").when(before < bb, "B").otherwise("C").alias("abc_class"))


def keyword_preview(products: DataFrame, keyword: str = "", order_by: str = "product_id", descending: bool = False,
                    page: int = 1, size: int = 20) -> DataFrame:
    """One sorted page of products whose name or description contains ``keyword`` (case-insensitive).

    The page comes from a bounded top-k of ``page * size`` rows; the match count
    is a global count joined as one row.
    """
    kw = F.lower(F.lit(keyword))
    cond = F.lit(True) if keyword == "" else (
        F.coalesce(F.lower("product_name").contains(kw), F.lit(False))
        | F.coalesce(F.lower("description").contains(kw), F.lit(False)))
    matches = products.where(cond)
    key = F.col(order_by).desc_nulls_last() if descending else F.col(order_by).asc_nulls_last()
    order = [key, F.col("product_id").asc()]
    first = (page - 1) * size
    top = matches.orderBy(*order).limit(page * size)
    ranked = top.select("product_id", "product_name", "price", "category_id",
                        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"))
    count = matches.agg(F.count(F.lit(1)).alias("match_count"))
    return attach_row(ranked.where(F.col("position") > first), count)
