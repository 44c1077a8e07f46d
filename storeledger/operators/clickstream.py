"""Clickstream: cleaning, session windows, behaviour transitions and activity profiles.

The raw feed arrives per day (``dt`` is the arrival day) with verbatim repeats,
late rows, NULL users and malformed times. Cleaning keeps late rows and rows
with unparseable times; only the jobs that need a time drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import ratio_or_zero, rnd
from .dimensions import as_date

# Behaviour types kept by cleaning, exactly as spelled (case and spaces count).
FUNNEL_TYPES = ("view", "click", "cart", "order")
# Every behaviour type the feed defines.
ALL_TYPES = ("view", "click", "cart", "order", "favorite", "search", "share")
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(col: str = "behavior_time") -> F.Column:
    """UTC date-time from ``yyyy-MM-dd HH:mm:ss`` text; NULL for NULL, empty or invalid text."""
    return F.try_to_timestamp(F.col(col), F.lit(EVENT_TIME_FORMAT))


def events_between(events: DataFrame, start, end) -> DataFrame:
    """Events from the day ``start`` to the day ``end`` with their ``event_time``.

    The text format sorts like the time, so most other rows are skipped while reading.
    """
    lo, hi = as_date(start), as_date(end)
    return (events.where(F.col("behavior_time").between(lo.cast("string"), F.date_add(hi, 1).cast("string")))
                  .withColumn("event_time", parse_event_time()).where(F.to_date("event_time").between(lo, hi)))


def clean_events(events: DataFrame, start=None, end=None) -> DataFrame:
    """Drop repeats, rows without a user and unknown types; add ``event_time``; with dates, only days from ``start`` to ``end``.

    Rows with one ``behavior_id`` are copies, so one of them stays and only the
    columns that a job uses are shuffled. Copies share their time, so the dates are judged first.
    """
    rows = events.withColumn("event_time", parse_event_time()) if start is None else events_between(events, start, end)
    return (rows.where(F.col("user_id").isNotNull() & F.col("behavior_type").isin(*FUNNEL_TYPES))
                .dropDuplicates(["behavior_id"]))


def session_activity(clean: DataFrame, width: str = "30 minutes", arrival_day: bool = False) -> DataFrame:
    """Per user, session and fixed window: action count, ordered behaviours, first and last time.

    Windows are tumbling and aligned to the epoch (``:00`` and ``:30`` for 30
    minutes), so a session crossing a boundary yields one row per window. With
    ``arrival_day`` the latest arrival day of the window's rows is kept as ``dt``
    (the day from which the window is complete), for writing by arrival day.
    """
    timed = clean.where(F.col("event_time").isNotNull())
    aggs = [F.count(F.lit(1)).alias("actions"),
            F.array_sort(F.collect_list(F.struct("event_time", "behavior_id", "behavior_type"))).alias("__evs"),
            F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end")]
    if arrival_day:
        aggs.append(F.max("dt").alias("dt"))
    out = (timed.groupBy("user_id", "session_id", F.window("event_time", width).alias("w")).agg(*aggs)
                .withColumn("behaviors", F.transform("__evs", lambda e: e["behavior_type"])))
    cols = ["user_id", "session_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "actions", "behaviors", "session_start", "session_end"]
    if arrival_day:
        cols.append("dt")
    return out.select(*cols)


def behavior_transitions(clean: DataFrame, by_arrival_day: bool = False) -> DataFrame:
    """Counts of (behaviour, next behaviour) within each user's session; the last event pairs with NULL.

    Events are ordered by ``event_time`` (NULL first) then ``behavior_id``.
    With ``by_arrival_day`` counts are kept per arrival day of the event.
    """
    w = Window.partitionBy("user_id", "session_id").orderBy(F.col("event_time").asc_nulls_first(), "behavior_id")
    pairs = clean.withColumn("next_behavior", F.lead("behavior_type").over(w))
    keys = ["behavior_type", "next_behavior"] + (["dt"] if by_arrival_day else [])
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def quality_trend_daily(events: DataFrame) -> DataFrame:
    """Per arrival day of the raw feed: completeness, accuracy and timeliness percentages and their change."""
    t = parse_event_time()
    filled = sum((F.col(c).isNotNull().cast("int") for c in ("user_id", "item_id", "behavior_time", "location")),
                 F.lit(0))
    accurate = F.col("behavior_type").isin(*ALL_TYPES) & t.isNotNull()
    timely = F.coalesce(F.to_date(t) == F.to_date(F.col("dt")), F.lit(False))
    daily = (events.groupBy("dt")
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.sum(filled).alias("__filled"),
                  F.count(F.when(accurate, 1)).alias("__accurate"),
                  F.count(F.when(timely, 1)).alias("__timely")))
    n = F.col("row_count").cast("double")
    daily = (daily.withColumn("completeness", rnd(F.lit(100.0) * F.col("__filled") / (n * 4), 2))
                  .withColumn("accuracy", rnd(F.lit(100.0) * F.col("__accurate") / n, 2))
                  .withColumn("timeliness", rnd(F.lit(100.0) * F.col("__timely") / n, 2)))
    # one row per arrival day: a small, bounded series
    w = Window.orderBy("dt")
    out = daily
    for c in ("completeness", "accuracy", "timeliness"):
        out = out.withColumn(c + "_change", rnd(F.coalesce(F.col(c) - F.lag(c).over(w), F.lit(0.0)), 2))
    return out.select("dt", "row_count", "completeness", "accuracy", "timeliness", "completeness_change",
                      "accuracy_change", "timeliness_change")


SHARES = {"device_type": "device_share", "referrer_type": "referrer_share", "browser_type": "browser_share"}


def _value_shares(rows: DataFrame) -> DataFrame:
    """Per user a map for each column in ``SHARES``: value -> share of the user's rows."""
    values = F.array(*[F.struct(F.lit(c).alias("kind"), F.coalesce(F.col(c), F.lit("unknown")).alias("value")) for c in SHARES])
    counts = (rows.select("user_id", F.explode(values).alias("v")).groupBy("user_id", "v.kind", "v.value")
                  .agg(F.count(F.lit(1)).alias("n")))
    entry = F.struct("value", "n")
    listed = counts.groupBy("user_id").agg(F.sum(F.when(F.col("kind") == "device_type", F.col("n"))).alias("__all"), *[
        F.collect_list(F.when(F.col("kind") == kind, entry)).alias(name) for kind, name in SHARES.items()])
    return listed.select("user_id", *[F.map_from_entries(F.transform(name, lambda e: F.struct(e["value"], e["n"] / F.col("__all")))).alias(name)
                                      for name in SHARES.values()])


def user_activity_30d(events: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Per user over the 30 days ending ``as_of``: visits, stay, views, pages, bounces, actions and shares.

    Every behaviour type counts; verbatim repeats count once. Share maps are
    built from per-(user, value) counts, so no user's rows are gathered in one
    place.
    """
    day = as_date(as_of)
    rows = events_between(events.where(F.col("user_id").isNotNull()), F.date_sub(day, 29), day).dropDuplicates(["behavior_id"])
    per_session = (rows.groupBy("user_id", "session_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("stay_time").alias("stay"), F.max("event_time").alias("last"),
                        *[F.count(F.when(F.col("behavior_type") == t, 1)).alias(t) for t in FUNNEL_TYPES]))
    visits = (per_session.groupBy("user_id")
              .agg(F.count("session_id").alias("visit_count"), F.sum("stay").alias("total_stay_time"), F.sum("n").alias("page_views"),
                   F.count(F.when(F.col("n") == 1, 1)).alias("bounce_count"),
                   *[F.sum(t).alias(f"{t}_count") for t in FUNNEL_TYPES], F.max("last").alias("last_visit")))
    distinct = rows.groupBy("user_id").agg(F.countDistinct("page_id").alias("distinct_pages"),
                                           F.countDistinct(F.to_date("event_time")).alias("active_days"))
    out = visits.join(distinct, "user_id").join(_value_shares(rows), "user_id")
    return out.select("user_id", "visit_count", "total_stay_time", "page_views", "distinct_pages",
                      "bounce_count", "view_count", "click_count", "cart_count", "order_count", "active_days", "last_visit",
                      "device_share", "referrer_share", "browser_share")


def product_funnel(clean: DataFrame, order_lines: DataFrame, orders: DataFrame, start="2023-01-01",
                   end="2023-12-31") -> DataFrame:
    """Per product: view, click, cart and order events, then paid orders and buyers, with step rates."""
    lo, hi = as_date(start), as_date(end)
    ev = (clean.where(F.to_date("event_time").between(lo, hi) & F.col("item_id").isNotNull())
               .groupBy(F.col("item_id").alias("product_id"))
               .agg(*[F.count(F.when(F.col("behavior_type") == t, 1)).alias(f"__{t}") for t in FUNNEL_TYPES]))
    paid_orders = (orders.where(F.col("order_status").isin(1, 2, 3) & F.to_date("created_at").between(lo, hi))
                         .select("order_id", "user_id"))
    paid = (order_lines.select("order_id", "product_id", "total_price").join(paid_orders, "order_id")
            .groupBy("product_id")
            .agg(F.countDistinct("order_id").alias("paid_orders"), F.countDistinct("user_id").alias("buyers"),
                 F.sum("total_price").alias("paid_amount")))
    j = ev.join(paid, "product_id", "full")
    counts = {t: F.coalesce(F.col(f"__{t}"), F.lit(0)).cast("long") for t in FUNNEL_TYPES}
    j = j.select("product_id", counts["view"].alias("view_count"), counts["click"].alias("click_count"),
                 counts["cart"].alias("cart_count"), counts["order"].alias("order_event_count"),
                 F.coalesce("paid_orders", F.lit(0)).cast("long").alias("paid_orders"),
                 F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
                 F.coalesce("paid_amount", F.lit(0)).cast("decimal(22,2)").alias("paid_amount"))
    return j.select("*",
                    rnd(ratio_or_zero("click_count", "view_count"), 4).alias("click_rate"),
                    rnd(ratio_or_zero("cart_count", "click_count"), 4).alias("cart_rate"),
                    rnd(ratio_or_zero("order_event_count", "cart_count"), 4).alias("order_rate"),
                    rnd(ratio_or_zero("paid_orders", "order_event_count"), 4).alias("pay_rate"),
                    rnd(ratio_or_zero("paid_amount", "buyers"), 2).alias("amount_per_buyer"))
