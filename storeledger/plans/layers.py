"""Wiring of the warehouse layers over one set of source tables.

``Layers`` builds each dimension, fact and summary once per instance, lazily,
so jobs that need several layers share one plan per layer. Nothing is
computed until a job writes or collects.
"""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions as dims
from ..operators import facts, summaries
from ..sources.tables import SourceTables, load_tables

#: Default of ``as_of``: every known user, product and supplier counts, however new.
ALL_KNOWN = "9999-12-31"
#: First and last day of stock balances unless a job names its own.
SPAN_START = "2022-01-01"
SPAN_END = "2023-12-31"


def balance_start(start) -> str:
    """First day of stock balances for a job from ``start``: the month before, for monthly growth.

    Balances begin on ``SPAN_START`` unless the job itself starts earlier; older
    movements are in the opening balance either way.
    """
    day = datetime.date.fromisoformat(str(start)[:10])
    before = str((day.replace(day=1) - datetime.timedelta(days=1)).replace(day=1))
    return SPAN_START if before < SPAN_START <= str(day) else before


class Layers:
    def __init__(self, tables: SourceTables, as_of: str = ALL_KNOWN,
                 start: str = SPAN_START, end: str = SPAN_END):
        self.t = tables
        self.spark: SparkSession = tables.spark
        self.as_of = as_of
        self.start = start
        self.end = end

    # dimensions
    @cached_property
    def dim_user(self) -> DataFrame:
        return dims.dim_user(self.t.shop_users, self.as_of)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.t.products, self.t.product_categories, self.t.supplier_profiles, self.as_of)

    @cached_property
    def product_keys(self) -> DataFrame:
        """``(product_id, category_id)`` of the products in the dimension, without the name lookups."""
        from pyspark.sql import functions as F
        return dims.dim_snapshot(self.t.products.select("product_id", "category_id", "created_at", "updated_at"),
                                 "product_id", ["product_id", "category_id"], self.as_of,
                                 F.to_date("created_at")).drop("dt")

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return dims.dim_supplier(self.t.supplier_profiles, self.as_of)

    @cached_property
    def dim_category(self) -> DataFrame:
        return dims.dim_category(self.t.product_categories, self.as_of)

    # facts
    @cached_property
    def fact_order(self) -> DataFrame:
        return facts.fact_order(self.t.shop_orders, self.dim_user)

    @cached_property
    def fact_order_line(self) -> DataFrame:
        return facts.fact_order_line(self.t.order_details, self.t.shop_orders, self.dim_product)

    @cached_property
    def order_line_context(self) -> DataFrame:
        """Order lines with their order's context, without product lookups (for jobs that need no names)."""
        return facts.order_line_context(self.t.order_details, self.t.shop_orders)

    @cached_property
    def fact_stock_movement(self) -> DataFrame:
        return facts.fact_stock_movement(self.t.inventory_logs, self.t.products)

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return facts.purchase_lines(self.t.inventory_logs, self.t.products)

    # summaries
    @cached_property
    def product_sales_daily(self) -> DataFrame:
        return summaries.product_sales_daily(self.order_line_context, self.product_keys)

    @cached_property
    def user_behavior_daily(self) -> DataFrame:
        return summaries.user_behavior_daily(self.fact_order, self.order_line_context, self.dim_user)

    @cached_property
    def supplier_daily_counts(self) -> DataFrame:
        return summaries.supplier_daily_counts(self.fact_order_line, self.dim_supplier)

    @cached_property
    def supplier_performance_daily(self) -> DataFrame:
        return self.supplier_daily_counts.select(*summaries.SUPPLIER_DAILY_COLUMNS)

    @cached_property
    def promotion_effect_daily(self) -> DataFrame:
        return summaries.promotion_effect_daily(self.fact_order_line, self.t.promotions)

    @cached_property
    def order_summary(self) -> DataFrame:
        return summaries.order_summary(self.t.shop_orders)

    @cached_property
    def stock_daily_balance(self) -> DataFrame:
        return summaries.stock_daily_balance(self.t.inventory_logs, self.t.products, self.start, self.end)

    @cached_property
    def promotion_customers_daily(self) -> DataFrame:
        return summaries.promotion_customers_daily(self.t.shop_orders)

    @cached_property
    def inventory_turnover_summary(self) -> DataFrame:
        return summaries.inventory_turnover_summary(self.fact_stock_movement, self.order_line_context, self.dim_product,
                                                    self.as_of)


def layers_for(spark: SparkSession, root: str, **kwargs) -> Layers:
    return Layers(load_tables(spark, root), **kwargs)
