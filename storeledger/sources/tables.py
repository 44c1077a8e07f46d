"""Declared schemas of the shop source tables and a loader for them.

Each table is read with its declared schema, so a file whose columns or types
drift fails at the boundary instead of deep inside a job. Reads are lazy:
projections and filters of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string

from ..session import ensure_utc

# Column names and types of the twelve source tables, in file order.
SCHEMAS: dict[str, str] = {
    "product_categories": (
        "category_id bigint, category_name string, parent_id bigint, category_level int, sort_order int, "
        "is_seasonal boolean, season_type string, sales_volume int, sales_amount decimal(12,2), "
        "created_at timestamp, updated_at timestamp"),
    "shop_users": (
        "user_id bigint, username string, password string, email string, phone string, address string, "
        "region string, city string, user_level string, register_time timestamp, last_login_time timestamp, "
        "total_orders int, total_amount decimal(12,2), promotion_sensitivity decimal(3,2), "
        "created_at timestamp, updated_at timestamp"),
    "supplier_profiles": (
        "supplier_id bigint, supplier_name string, contact_name string, contact_phone string, email string, "
        "address string, region string, city string, supply_capacity int, cooperation_start_date date, "
        "credit_score int, supply_stability decimal(3,2), avg_delivery_days int, "
        "created_at timestamp, updated_at timestamp"),
    "products": (
        "product_id bigint, product_name string, category_id bigint, supplier_id bigint, brand_id bigint, "
        "price decimal(12,2), stock int, unit string, description string, popularity_level string, "
        "is_seasonal boolean, season_type string, min_stock int, max_stock int, reorder_point int, "
        "safety_stock int, turnover_days int, turnover_rate decimal(5,2), sales_volume int, "
        "sales_amount decimal(12,2), avg_rating decimal(2,1), created_at timestamp, updated_at timestamp"),
    "promotions": (
        "promotion_id bigint, promotion_name string, promotion_type string, start_time timestamp, "
        "end_time timestamp, discount_rate decimal(3,2), status int, participant_count int, order_count int, "
        "total_discount_amount decimal(12,2), created_at timestamp, updated_at timestamp"),
    "shop_orders": (
        "order_id bigint, user_id bigint, order_status int, total_amount decimal(12,2), "
        "actual_amount decimal(12,2), payment_method int, shipping_address string, shipping_phone string, "
        "shipping_name string, region string, city string, order_source string, promotion_id bigint, "
        "promotion_discount decimal(12,2), weather string, delivery_days int, is_first_order boolean, "
        "created_at timestamp, updated_at timestamp"),
    "order_details": (
        "detail_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2), "
        "original_price decimal(12,2), total_price decimal(12,2), discount_amount decimal(12,2), "
        "is_seasonal_price boolean, is_promotion_price boolean, rating decimal(2,1), review string, "
        "created_at timestamp, updated_at timestamp"),
    "inventory_logs": (
        "log_id bigint, product_id bigint, change_type int, change_quantity int, before_quantity int, "
        "after_quantity int, related_order_id bigint, operator string, remark string, created_at timestamp"),
    "price_history": (
        "history_id bigint, product_id bigint, old_price decimal(12,2), new_price decimal(12,2), "
        "change_reason string, operator string, created_at timestamp"),
    "user_behavior": (
        "behavior_id bigint, user_id bigint, session_id string, behavior_type string, behavior_time string, "
        "item_id bigint, page_id string, stay_time bigint, device_type string, browser_type string, "
        "referrer_type string, location string, dt string"),
    "payments": (
        "payment_id bigint, order_id bigint, user_id bigint, payment_method string, transaction_no string, "
        "payment_amount decimal(12,2), currency string, exchange_rate decimal(10,4), status string, "
        "payment_time timestamp, callback_time timestamp, callback_content string, create_time timestamp, "
        "update_time timestamp"),
    "refunds": (
        "refund_id bigint, order_id bigint, user_id bigint, refund_amount decimal(12,2), refund_reason string, "
        "refund_type string, status string, refund_time timestamp, payment_id bigint, transaction_no string, "
        "currency string, exchange_rate decimal(10,4), create_time timestamp, update_time timestamp"),
}

# Purchasing, log-in and offer feeds, which only the jobs named after them read.
FEED_SCHEMAS: dict[str, str] = {
    "purchase_orders": (
        "purchase_order_id bigint, supplier_id bigint, order_date date, expected_delivery_date date, "
        "actual_delivery_date date, status string, total_amount decimal(14,2), payment_status string, "
        "shipping_cost decimal(12,2), created_at timestamp, updated_at timestamp"),
    "purchase_order_items": (
        "purchase_order_item_id bigint, purchase_order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(12,2), total_price decimal(14,2), received_quantity int, status string"),
    "user_login_logs": (
        "log_id bigint, user_id bigint, login_time timestamp, logout_time timestamp, ip_address string, "
        "device_type string, os_type string, browser_type string, session_id string, login_status string, "
        "login_source string, location string, created_at timestamp"),
    "product_offers": (
        "offer_id bigint, promotion_id bigint, product_id bigint, promotion_price decimal(12,2), "
        "start_time timestamp, end_time timestamp, stock_limit int, created_at timestamp"),
}

# Primary key (first column) of each source table.
PRIMARY_KEYS: dict[str, str] = {name: ddl.split(" ", 1)[0] for name, ddl in SCHEMAS.items()}

SOURCE_TABLES: tuple[str, ...] = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    return _parse_datatype_string(SCHEMAS.get(name) or FEED_SCHEMAS[name])


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


class SourceTables:
    """Lazy access to the source tables under one folder: ``tables.shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS and name not in FEED_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, root: str) -> SourceTables:
    return SourceTables(spark, root)
