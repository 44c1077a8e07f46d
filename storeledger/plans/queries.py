"""Ready-to-run queries over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame with the query's
published columns. Parameters have the documented defaults and can be
passed as keywords.
"""

from __future__ import annotations

import calendar
import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions as dims
from ..operators import analysis, clickstream, customers, facts, landing, marts, order_flow, purchasing, rules, summaries, trade
from .layers import Layers, balance_start, layers_for


def _layers(spark: SparkSession, root: str, **kw) -> Layers:
    return layers_for(spark, root, **kw)


# ---- dimensions -----------------------------------------------------------

def dim_user(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Latest version of each user registered by ``as_of``, without the password."""
    return _layers(spark, root, as_of=as_of).dim_user


def dim_product(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Products with stock thresholds and category and supplier names."""
    return _layers(spark, root, as_of=as_of).dim_product


def dim_supplier(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Suppliers cooperating on ``as_of``, newest profile version."""
    return _layers(spark, root, as_of=as_of).dim_supplier


def dim_category(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Categories created by ``as_of`` with names as stored."""
    return _layers(spark, root, as_of=as_of).dim_category


# ---- facts ----------------------------------------------------------------

def fact_order(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Orders with the user's place and a recomputed first-order flag."""
    return _layers(spark, root, as_of=as_of).fact_order


def fact_order_line(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Order lines with order context, product attributes and the recomputed promotion discount."""
    return _layers(spark, root, as_of=as_of).fact_order_line


def fact_stock_movement(spark: SparkSession, root: str, outbound=(2,)) -> DataFrame:
    """Stock ledger with signed changes and balances rebuilt from the previous row."""
    lay = _layers(spark, root)
    return facts.fact_stock_movement(lay.t.inventory_logs, lay.t.products, outbound)


def fact_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Price log with the previous price, change rate and direction."""
    lay = _layers(spark, root)
    return facts.fact_price_change(lay.t.price_history, lay.t.products)


def fact_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Per promotion: orders, participants, discount, sales and return ratio of its promotion-priced lines."""
    lay = _layers(spark, root)
    return facts.fact_promotion(lay.t.promotions, lay.order_line_context)


def fact_payment(spark: SparkSession, root: str, success_status=("success",)) -> DataFrame:
    """Every payment attempt with a success flag."""
    return facts.fact_payment(_layers(spark, root).t.payments, success_status)


def fact_refund(spark: SparkSession, root: str) -> DataFrame:
    """Refunds with apply, review and completion times."""
    return facts.fact_refund(_layers(spark, root).t.refunds)


def purchase_lines(spark: SparkSession, root: str, cost_ratio: float = 0.6) -> DataFrame:
    """Purchase lines stood in from inbound stock movements, at cost."""
    lay = _layers(spark, root)
    return facts.purchase_lines(lay.t.inventory_logs, lay.t.products, cost_ratio)


# ---- summaries ------------------------------------------------------------

def product_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per product and day over completed orders."""
    return _layers(spark, root).product_sales_daily


def user_behavior_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per user and order day, all statuses."""
    return _layers(spark, root).user_behavior_daily


def supplier_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per supplier and day over completed lines."""
    return _layers(spark, root).supplier_performance_daily


def promotion_effect_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per promotion and day over completed orders."""
    return _layers(spark, root).promotion_effect_daily


def inventory_turnover_summary(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Per product as of a date: stock, sales speed, turnover, status and scores."""
    return _layers(spark, root, as_of=as_of).inventory_turnover_summary


def category_turnover(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Per category: turnover means and low-stock and overstock counts."""
    return summaries.category_turnover(_layers(spark, root, as_of=as_of).inventory_turnover_summary)


def user_lifetime_stats(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Every user's lifetime purchasing, buyers and non-buyers alike."""
    lay = _layers(spark, root, as_of=as_of)
    return summaries.user_lifetime_stats(lay.dim_user, lay.t.shop_orders, lay.t.order_details, as_of)


def product_lifetime_stats(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Every product's lifetime sales with its category."""
    lay = _layers(spark, root, as_of=as_of)
    return summaries.product_lifetime_stats(lay.dim_product, lay.order_line_context, as_of)


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per order for the operations marts."""
    return _layers(spark, root).order_summary


def stock_daily_balance(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2023-12-31") -> DataFrame:
    """Closing stock per product and day, carried over quiet days."""
    return _layers(spark, root, start=start, end=end).stock_daily_balance


def promotion_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per promotion and day: customers, orders, amount and repeat buyers."""
    return _layers(spark, root).promotion_customers_daily


def supplier_purchases(spark: SparkSession, root: str, cost_ratio: float = 0.6) -> DataFrame:
    """Per supplier and month of stand-in purchase lines."""
    lay = _layers(spark, root)
    return summaries.supplier_purchases(facts.purchase_lines(lay.t.inventory_logs, lay.t.products, cost_ratio))


# ---- marts ----------------------------------------------------------------

def user_value_mart(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per day and user level: buying users, mean orders and mean spend."""
    return marts.user_value_mart(_layers(spark, root).user_behavior_daily, start, end)


def promo_sensitivity_mart(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per day and user level: promotion sensitivity of buying users."""
    return marts.promo_sensitivity_mart(_layers(spark, root).user_behavior_daily, start, end)


def user_spend_trend(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per month and user: spend with calendar month-on-month and year-on-year growth."""
    lay = _layers(spark, root)
    return marts.user_spend_trend(lay.user_behavior_daily, lay.dim_user, start, end)


def hot_product_rank(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Daily hot-product ranking by a min-max score of quantity, sales and rating."""
    return marts.hot_product_rank(_layers(spark, root).product_sales_daily, start, end)


def category_sales_mart(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per day and category name: sales, quantity, rating, products and share of the day."""
    lay = _layers(spark, root)
    return marts.category_sales_mart(lay.product_sales_daily, lay.dim_category, start, end)


def supplier_score_rank(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Daily supplier ranking by a min-max score."""
    return marts.supplier_score_rank(_layers(spark, root).supplier_performance_daily, start, end)


def supplier_delivery_monthly(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per month and supplier: deliveries, punctuality, issues and growth."""
    return marts.supplier_delivery_monthly(_layers(spark, root).supplier_daily_counts, start, end)


def promotion_effect_rank(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Daily promotion ranking by a min-max score."""
    return marts.promotion_effect_rank(_layers(spark, root).promotion_effect_daily, start, end)


def promotion_customer_mart(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Per promotion and day: orders and spend per customer and repeat share."""
    return marts.promotion_customer_mart(_layers(spark, root).promotion_customers_daily, start, end)


def inventory_health_daily(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2023-12-31") -> DataFrame:
    """Per product and day: stock status and health score."""
    lay = _layers(spark, root, start=start, end=end)
    return marts.inventory_health_daily(lay.stock_daily_balance, lay.product_sales_daily, start, end)


def inventory_turnover_monthly(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2023-12-31") -> DataFrame:
    """Per month and category: turnover over product-days and its growth.

    Every month that the range touches counts whole, and the month before it feeds the growth.
    """
    last = datetime.date.fromisoformat(end)
    last = last.replace(day=calendar.monthrange(last.year, last.month)[1])
    lay = _layers(spark, root, start=balance_start(start), end=str(last))
    return marts.inventory_turnover_monthly(lay.stock_daily_balance, lay.product_sales_daily, lay.t.products, start, end)


def operations_overall_daily(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2023-12-31") -> DataFrame:
    """Daily operations overview over four summaries."""
    lay = _layers(spark, root, start=start, end=end)
    health = marts.inventory_health_daily(lay.stock_daily_balance, lay.product_sales_daily, start, end)
    return marts.operations_overall_daily(summaries.user_spend_daily(lay.order_summary), lay.order_summary, health,
                                          lay.supplier_performance_daily, start, end)


def operations_trend_monthly(spark: SparkSession, root: str, run_month: str = "2023-12") -> DataFrame:
    """Monthly operations trend up to ``run_month``."""
    return marts.operations_trend_monthly(_layers(spark, root).order_summary, run_month)


# ---- rules on dimensions --------------------------------------------------

def flatten_category_tree(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth, path, leaf flag and inherited season of every category."""
    return dims.flatten_hierarchy(_layers(spark, root).t.product_categories)


def product_price_tiers(spark: SparkSession, root: str,
                        tiers=((0, "budget"), (50, "mid"), (200, "premium"), (1000, "luxury"))) -> DataFrame:
    """Price segment of every product from a threshold table."""
    products = _layers(spark, root).t.products.select("product_id", "price")
    return dims.assign_tiers(products, "price", tiers, "price_segment")


# ---- clickstream ----------------------------------------------------------

def clean_behavior_events(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned clickstream: no verbatim repeats, no user-less rows, only funnel types; parsed event time."""
    return clickstream.clean_events(_layers(spark, root).t.user_behavior)


def session_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user, session and 30-minute window: actions, ordered behaviours, first and last time."""
    return clickstream.session_activity(clickstream.clean_events(_layers(spark, root).t.user_behavior))


def behavior_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of behaviour-to-next-behaviour transitions within sessions."""
    return clickstream.behavior_transitions(clickstream.clean_events(_layers(spark, root).t.user_behavior))


def quality_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: completeness, accuracy and timeliness of the raw clickstream."""
    return clickstream.quality_trend_daily(_layers(spark, root).t.user_behavior)


def user_activity_30d(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Per user over the last 30 days of clicks."""
    return clickstream.user_activity_30d(_layers(spark, root).t.user_behavior, as_of)


def product_funnel(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Per product: click funnel and paid orders with step rates."""
    t = _layers(spark, root).t
    return clickstream.product_funnel(clickstream.clean_events(t.user_behavior, start, end), t.order_details, t.shop_orders,
                                      start, end)


# ---- analysis -------------------------------------------------------------

def sales_period_summary(spark: SparkSession, root: str, start: str = "2023-12-02", end: str = "2023-12-31") -> DataFrame:
    """A range's totals against the range just before."""
    t = _layers(spark, root).t
    first, last = datetime.date.fromisoformat(start), datetime.date.fromisoformat(end)
    events = clickstream.clean_events(t.user_behavior, str(first - (last - first) - datetime.timedelta(days=1)), end)
    return analysis.sales_period_summary(t.shop_orders, events, start, end)


def sales_trend(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    """Sales per calendar period with growth."""
    return analysis.sales_trend(_layers(spark, root).t.shop_orders, grain)


def weekday_comparison(spark: SparkSession, root: str, week: str = "2023-12-25") -> DataFrame:
    """A week's weekday sales against the week before."""
    return analysis.weekday_comparison(_layers(spark, root).t.shop_orders, week)


def hourly_sales(spark: SparkSession, root: str, start: str = "2023-12-02", end: str = "2023-12-31") -> DataFrame:
    """Sales for each of the 24 hours over a range."""
    return analysis.hourly_sales(_layers(spark, root).t.shop_orders, start, end)


def sales_mix(spark: SparkSession, root: str, start: str = "2023-12-02", end: str = "2023-12-31") -> DataFrame:
    """Sales and shares by channel, category and region."""
    lay = _layers(spark, root)
    return analysis.sales_mix(lay.t.shop_orders, lay.t.order_details, lay.dim_product, start, end)


def top_products(spark: SparkSession, root: str, start: str = "2023-12-02", end: str = "2023-12-31", n: int = 10,
                 by: str = "amount", category_id=None) -> DataFrame:
    """Top n products by amount or quantity."""
    t = _layers(spark, root).t
    return analysis.top_products(t.order_details, t.shop_orders, t.products, start, end, n, by, category_id)


def product_profit(spark: SparkSession, root: str, start: str = "2023-12-02", end: str = "2023-12-31",
                   cost_ratio: float = 0.6) -> DataFrame:
    """Per product and overall: sales, cost, profit and margin."""
    t = _layers(spark, root).t
    return analysis.product_profit(t.order_details, t.shop_orders, t.products, start, end, cost_ratio)


def product_daily_trend(spark: SparkSession, root: str, start: str = "2023-12-02", end: str = "2023-12-31",
                        category_id=None) -> DataFrame:
    """Daily sales for every day of a range."""
    t = _layers(spark, root).t
    return analysis.product_daily_trend(t.order_details, t.shop_orders, t.products, start, end, category_id)


def region_sales(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2023-12-31") -> DataFrame:
    """Sales by region and city with subtotals."""
    lay = _layers(spark, root)
    return analysis.region_sales(lay.t.shop_orders, lay.dim_user, start, end)


def top_regions(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2023-12-31", n: int = 10,
                by: str = "sales") -> DataFrame:
    """Top n cities by sales or growth."""
    return analysis.top_regions(region_sales(spark, root, start, end), n, by)


def region_seasonality(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Region by month sales matrix."""
    return analysis.region_seasonality(_layers(spark, root).t.shop_orders, year)


def customer_rfm(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """RFM scores and segments with exact quintile cut points."""
    lay = _layers(spark, root, as_of=as_of)
    return analysis.customer_rfm(lay.t.shop_orders, lay.dim_user, as_of)


def customer_rfm_approx(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """RFM scores and segments with approximate quintile cut points."""
    lay = _layers(spark, root, as_of=as_of)
    return analysis.customer_rfm(lay.t.shop_orders, lay.dim_user, as_of, approximate=True)


def rfm_distributions(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Buyer counts per segment, region and band."""
    return analysis.rfm_distributions(customer_rfm(spark, root, as_of))


def user_value_layers(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Six-score value layers of buyers."""
    return analysis.user_value_layers(_layers(spark, root).t.shop_orders, as_of)


def churn_warning(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Churn risk per buyer."""
    return analysis.churn_warning(_layers(spark, root).t.shop_orders, as_of)


def daily_dashboard(spark: SparkSession, root: str, day: str = "2023-12-31") -> DataFrame:
    """One-row dashboard for a day."""
    lay = _layers(spark, root, start=day, end=day)
    return analysis.daily_dashboard(lay.t.shop_orders, lay.stock_daily_balance, day)


def purchase_vs_sales(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2023-12-31") -> DataFrame:
    """Per category: purchases, sales and gross profit."""
    lay = _layers(spark, root)
    return analysis.purchase_vs_sales(lay.purchase_lines, lay.t.order_details, lay.t.shop_orders, lay.t.products,
                                      start, end)


def stock_summary(spark: SparkSession, root: str, day: str = "2023-12-31") -> DataFrame:
    """Stock position on a day, overall and by category."""
    lay = _layers(spark, root, start=day, end=day)
    return analysis.stock_summary(lay.stock_daily_balance, lay.t.products, day)


def _category_roots(lay: Layers) -> DataFrame:
    from pyspark.sql import functions as F
    tree = dims.flatten_hierarchy(lay.t.product_categories)
    names = lay.t.product_categories.select(F.col("category_id").alias("root_id"), F.col("category_name").alias("root_name"))
    return tree.join(names, "root_id", "left").select("category_id", "root_name")


def value_turnover(spark: SparkSession, root: str, as_of: str = "2023-12-31", cost_ratio: float = 0.6,
                   benchmarks: dict | None = None) -> DataFrame:
    """Per product: annual turnover of stock value against the root category's benchmark."""
    from pyspark.sql import functions as F
    lay = _layers(spark, root, start=None, end=as_of)
    balance = summaries.stock_daily_balance(lay.t.inventory_logs, lay.t.products,
                                            F.date_sub(dims.as_date(as_of), 364), as_of)
    return analysis.value_turnover(balance, lay.t.order_details, lay.t.shop_orders, lay.t.products,
                                   _category_roots(lay), as_of, cost_ratio, benchmarks)


def turnover_overview(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Turnover overview overall and per category."""
    return analysis.turnover_overview(value_turnover(spark, root, as_of))


def abc_stock_classes(spark: SparkSession, root: str, day: str = "2023-12-31", cuts=(0.8, 0.95)) -> DataFrame:
    """ABC classes by stock value on a day."""
    lay = _layers(spark, root, start=day, end=day)
    return analysis.abc_stock_classes(lay.stock_daily_balance, lay.t.products, day, cuts)


def keyword_preview(spark: SparkSession, root: str, keyword: str = "", order_by: str = "product_id",
                    descending: bool = False, page: int = 1, size: int = 20) -> DataFrame:
    """One sorted page of keyword matches over products."""
    return analysis.keyword_preview(_layers(spark, root).t.products, keyword, order_by, descending, page, size)


# ---- trade ----------------------------------------------------------------

def user_trade_30d(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Per user over the last 30 days: orders, range bought, payments and refunds."""
    t = _layers(spark, root).t
    return trade.user_trade_30d(t.shop_orders, t.order_details, t.products, t.payments, t.refunds, as_of)


def product_trade_30d(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Per product over the last 30 days."""
    t = _layers(spark, root).t
    return trade.trade_30d(t.shop_orders, t.order_details, t.refunds, t.user_behavior, t.products, "product", as_of)


def category_trade_30d(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Per category over the last 30 days."""
    t = _layers(spark, root).t
    return trade.trade_30d(t.shop_orders, t.order_details, t.refunds, t.user_behavior, t.products, "category", as_of)


def brand_trade_30d(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Per brand over the last 30 days."""
    t = _layers(spark, root).t
    return trade.trade_30d(t.shop_orders, t.order_details, t.refunds, t.user_behavior, t.products, "brand", as_of)


def buyer_overview_daily(spark: SparkSession, root: str, start: str = "2022-01-01", end: str = "2023-12-31") -> DataFrame:
    """Daily buyer overview."""
    lay = _layers(spark, root)
    return trade.buyer_overview_daily(lay.dim_user, lay.t.shop_orders, lay.t.payments, lay.t.refunds, start, end)


def product_rank_change(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Per period and product: rank by paid amount and its change."""
    t = _layers(spark, root).t
    return trade.product_rank_change(t.order_details, t.shop_orders, grain)


def trade_stats(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    """Per period trade statistics."""
    t = _layers(spark, root).t
    return trade.trade_stats(t.shop_orders, t.order_details, t.products, t.payments, t.refunds, grain)


def trade_trend(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Trade measures with period-on-period and year-on-year growth."""
    return trade.trade_trend(trade_stats(spark, root, grain), grain)


# ---- quality --------------------------------------------------------------

def _source_frames(lay: Layers) -> dict[str, DataFrame]:
    from ..sources.tables import SOURCE_TABLES
    return {name: lay.t.get(name) for name in SOURCE_TABLES}


# ---- rules ----------------------------------------------------------------

def price_as_of_order(spark: SparkSession, root: str) -> DataFrame:
    """Logged price in effect at each order line's time."""
    t = _layers(spark, root).t
    return rules.price_as_of_order(t.order_details, t.price_history)


def refresh_stock_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Stock recomputed from the ledger and merged into a new snapshot that starts from the products' own stock."""
    from . import jobs
    return jobs.merge_stock_snapshot(spark, root, _run_folder(spark, "stock_snapshot"))


def best_offer_price(spark: SparkSession, root: str) -> DataFrame:
    """Each order line at the lowest offer for its product on the order date, or at list price."""
    from pyspark.sql import functions as F
    t = _layers(spark, root).t
    lines = (t.order_details.join(t.shop_orders.select("order_id", F.to_date("created_at").alias("order_date")), "order_id")
             .select("detail_id", "product_id", "order_date", "quantity", F.col("original_price").alias("list_price"),
                     F.col("unit_price").alias("paid_price")))
    return rules.best_promotion(lines, t.product_offers)


def tag_order_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Each order's source and promotion re-derived from campaign windows."""
    t = _layers(spark, root).t
    return rules.tag_campaigns(t.shop_orders, t.promotions)


def supplier_stability_score(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Supplier stability from cooperation length and credit."""
    return rules.supplier_stability(_layers(spark, root).t.supplier_profiles, as_of)


def stock_policy(spark: SparkSession, root: str) -> DataFrame:
    """Safety, minimum, reorder-point and maximum stock per product."""
    return rules.stock_policy(_layers(spark, root).t.products)


# ---- jobs that write ------------------------------------------------------
# Each writes under ``<warehouse dir>/storeledger/<job name>`` of the session
# and returns what it wrote, read back.

def _out(spark: SparkSession, name: str) -> str:
    from ..session import shared_dir
    return shared_dir(spark, f"storeledger/{name}")


def _run_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for each run, for jobs that start a table anew."""
    return f"{_out(spark, name)}/{uuid.uuid4().hex}"


def land_source_tables(spark: SparkSession, root: str, run_time: str = "2024-01-01 00:00:00") -> DataFrame:
    """Land the eight shop feeds into the raw layer; rows per feed and business date."""
    from . import jobs
    return jobs.land_source_tables(spark, root, _out(spark, "land_source_tables"), run_time)


def land_payment_refund_feeds(spark: SparkSession, root: str, run_time: str = "2024-01-01 00:00:00",
                              run_date: str = "2024-01-01") -> DataFrame:
    """Land payments and refunds with a dated archive copy; rows per feed and business date."""
    from . import jobs
    return jobs.land_payment_refund_feeds(spark, root, _out(spark, "land_payment_refund_feeds"), run_time, run_date)


def daily_warehouse_run(spark: SparkSession, root: str, start: str = "2023-12-01", end: str = "2023-12-31") -> DataFrame:
    """Run every layer for a date range; rows per output table and partition written."""
    from . import jobs
    return jobs.daily_warehouse_run(spark, root, _out(spark, "daily_warehouse_run"), start, end)


def publish_serving_slice(spark: SparkSession, root: str, dt: str = "2023-12-31") -> DataFrame:
    """Publish one day's slice of four summaries and thirteen marts; rows per published table."""
    from . import jobs
    return jobs.publish_serving_slice(spark, root, _out(spark, "serving"), dt)


def export_user_order_stats(spark: SparkSession, root: str, run_date: str = "2024-01-01") -> DataFrame:
    """Per user and order day statistics, archived as a dated Parquet copy."""
    from . import jobs
    return jobs.export_user_order_stats(spark, root, _out(spark, "export_user_order_stats"), run_date)


def expire_old_partitions(spark: SparkSession, root: str, as_of: str = "2023-12-31", dry_run: bool = True) -> DataFrame:
    """Partitions past their layer's retention (listed on a dry run, archived and dropped otherwise)."""
    from . import jobs
    return jobs.expire_old_partitions(spark, root, _out(spark, "expire_old_partitions"), as_of, dry_run)


def clickstream_daily_job(spark: SparkSession, root: str, dt: str = "2023-12-31") -> DataFrame:
    """One arrival day of clicks: cleaned, sessionised and written with its transitions."""
    from . import jobs
    return jobs.clickstream_daily_job(spark, root, _out(spark, "clickstream_daily_job"), dt)


def quality_report(spark: SparkSession, root: str, run_date: str = "2024-01-01") -> DataFrame:
    """All checks in one results table written by run date."""
    from . import jobs
    return jobs.quality_report(spark, root, _out(spark, "quality_report"), run_date)


def dim_date(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Calendar dimension over the whole years in which orders were placed, or from ``start`` to ``end``."""
    from pyspark.sql import functions as F
    from ..sources import io
    span = _layers(spark, root).t.shop_orders.agg(F.min("created_at").alias("a"), F.max("created_at").alias("z"))
    first = dims.as_date(start) if start else F.to_date(F.date_trunc("year", "a"))
    last = dims.as_date(end) if end else F.date_sub(F.add_months(F.to_date(F.date_trunc("year", "z")), 12), 1)
    days = span.select(F.explode(F.sequence(first, last)).alias("dt"))
    return io.replace_table(dims.dim_date(days), _out(spark, "dim_date"), ["dt"])


def dim_user_history(spark: SparkSession, root: str) -> DataFrame:
    """User attributes with their periods of validity."""
    from ..sources import io
    return io.replace_table(customers.user_history(_layers(spark, root).t.shop_users), _out(spark, "dim_user_history"))


def land_category_feed(spark: SparkSession, root: str, run_time: str = "2024-01-01 00:00:00") -> DataFrame:
    """Land the category feed into the raw layer with a dated archive copy."""
    from . import jobs
    return jobs.land_category_feed(spark, root, _out(spark, "land_category_feed"), run_time)


def export_table_csv(spark: SparkSession, root: str, table: str = "order_details") -> DataFrame:
    """Export a source table as CSV and return the rows read back from the files."""
    from ..sources import io
    df, path = _layers(spark, root).t.get(table), f"{_out(spark, 'csv')}/{table}"
    io.export_csv(df, path)
    return io.read_csv(spark, path, df)


def purchase_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the purchasing side of the warehouse; purchasing per supplier and month."""
    from . import jobs
    return jobs.purchase_warehouse_run(spark, root, _out(spark, "purchase_warehouse_run"))


def incremental_order_load(spark: SparkSession, root: str, since: str = "2023-12-01 00:00:00") -> DataFrame:
    """Build the order layer as it stood at ``since``, then merge what changed from then on; rows per rewritten day."""
    from . import jobs
    return jobs.merge_changed_orders(spark, root, _run_folder(spark, "incremental_order_load"), since)


def restate_daily_sales(spark: SparkSession, root: str, since: str = "2023-12-01 00:00:00") -> DataFrame:
    """Build the sales layers as they stood at ``since``, then merge what changed from then on; every restated figure."""
    from . import layer_jobs
    return layer_jobs.restate_daily_sales(spark, root, _run_folder(spark, "restate_daily_sales"), since)


def payment_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the payment side of the warehouse; takings per day and payment method."""
    from . import layer_jobs
    return layer_jobs.payment_warehouse_run(spark, root, _out(spark, "payment_warehouse_run"))


def register_layer_tables(spark: SparkSession, root: str, run_time: str = "2024-01-01 00:00:00") -> DataFrame:
    """Write the raw layer, register its tables in a database of their own and describe their columns."""
    from . import layer_jobs
    folder = _run_folder(spark, "register_layer_tables")
    return layer_jobs.register_raw_layer(spark, root, folder, f"raw_{folder.rsplit('/', 1)[1]}", run_time)


def live_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Follow the stock ledger as a stream; the alert list once every movement has been read."""
    from ..sources import io
    from ..streaming.stock_alerts import start_stock_alerts
    run = _run_folder(spark, "live_stock_alerts")
    start_stock_alerts(spark, f"{root.rstrip('/')}/inventory_logs*.parquet", _layers(spark, root).t.products,
                       f"{run}/alerts", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/alerts/version={io.latest_version(spark, f'{run}/alerts')}")


# ---- purchasing, customers and order flow ---------------------------------

def purchase_receipt_match(spark: SparkSession, root: str) -> DataFrame:
    """Goods received on purchase orders against inbound ledger bookings, per product and day."""
    t = _layers(spark, root).t
    return purchasing.purchase_receipt_match(t.purchase_orders, t.purchase_order_items, t.inventory_logs)


def stock_ageing(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    """Units of each product's stock by how long they have lain."""
    return purchasing.stock_ageing(_layers(spark, root).t.inventory_logs, as_of)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """What to reorder from each supplier."""
    t = _layers(spark, root).t
    return purchasing.replenishment_plan(t.products, t.inventory_logs, t.purchase_orders, t.purchase_order_items)


def fact_login(spark: SparkSession, root: str) -> DataFrame:
    """Log-in attempts with a success flag and a risk level."""
    return facts.fact_login(_layers(spark, root).t.user_login_logs)


def land_user_logins(spark: SparkSession, root: str, run_time: str = "2024-01-01 00:00:00") -> DataFrame:
    """Land the login log by login date."""
    from ..sources import io
    landed = landing.land_logins(_layers(spark, root).t.user_login_logs, run_time)
    return io.replace_table(landed, _out(spark, "land_user_logins"), ["dt"])


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each registration month's users who log in again in later months."""
    t = _layers(spark, root).t
    return customers.user_retention(t.shop_users, t.user_login_logs)


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Products left in users' carts."""
    t = _layers(spark, root).t
    return customers.abandoned_carts(t.user_behavior, t.shop_orders, t.order_details, t.products)


def referrer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales by the traffic source of the buyer's last visit."""
    t = _layers(spark, root).t
    return customers.referrer_sales(t.shop_orders, t.user_behavior)


def order_completion_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Order completion per month and region."""
    t = _layers(spark, root).t
    return order_flow.order_completion_monthly(t.shop_orders, t.payments, t.refunds)


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every order against its payments and refunds."""
    t = _layers(spark, root).t
    return order_flow.order_payment_reconciliation(t.shop_orders, t.payments, t.refunds)


def sales_filter_cube(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales under every combination of category, region and channel filters."""
    t = _layers(spark, root).t
    return order_flow.sales_filter_cube(t.order_details, t.shop_orders, t.products)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share orders."""
    t = _layers(spark, root).t
    return order_flow.products_bought_together(t.order_details, t.shop_orders)


def offer_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Each offer's sales against the equally long period before it."""
    t = _layers(spark, root).t
    return order_flow.offer_uplift(t.product_offers, t.order_details, t.shop_orders)


#: Last days of the months of 2023.
MONTH_ENDS_2023 = tuple(f"2023-{m:02d}-{calendar.monthrange(2023, m)[1]}" for m in range(1, 13))


def stock_turnover_category_report(spark: SparkSession, root: str, as_of_dates=MONTH_ENDS_2023) -> DataFrame:
    """Category stock turnover as of several dates, with the change from one date to the next."""
    from ..session import cut_lineage
    lay = _layers(spark, root)
    movements, lines = cut_lineage(lay.fact_stock_movement), cut_lineage(lay.order_line_context)
    turnover = [summaries.category_turnover(summaries.inventory_turnover_summary(
        movements, lines, _layers(spark, root, as_of=day).dim_product, day)) for day in sorted(set(map(str, as_of_dates)))]
    return summaries.turnover_report(turnover, lay.t.product_categories)
