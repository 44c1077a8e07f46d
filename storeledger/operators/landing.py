"""Landing: source rows into the raw layer, unchanged, with load time and business date.

Every row lands once as it came (repeats and versions included, text not
trimmed); only secrets are dropped. ``dt`` is the UTC date of the feed's time
column and NULL when that time is NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Business-date column of each shop feed.
FEED_TIME_COLUMNS = {
    "shop_orders": "created_at",
    "order_details": "created_at",
    "products": "created_at",
    "inventory_logs": "created_at",
    "price_history": "created_at",
    "shop_users": "register_time",
    "supplier_profiles": "cooperation_start_date",
    "promotions": "start_time",
    "payments": "create_time",
    "refunds": "create_time",
}

# Columns that never leave the source system.
SECRET_COLUMNS = {"shop_users": ("password",)}


def _ts(run_time) -> F.Column:
    if isinstance(run_time, F.Column):
        return run_time
    if isinstance(run_time, str):
        run_time = _dt.datetime.fromisoformat(run_time)
    return F.lit(run_time).cast("timestamp")


def land(df: DataFrame, time_col: str, run_time) -> DataFrame:
    """All columns plus ``etl_time`` (the run time) and ``dt`` (UTC date of ``time_col``)."""
    return df.withColumns({"etl_time": _ts(run_time), "dt": F.to_date(F.col(time_col))})


def land_feed(df: DataFrame, feed: str, run_time) -> DataFrame:
    """Land one named feed: drop its secret columns and date rows by its time column."""
    drop = SECRET_COLUMNS.get(feed, ())
    return land(df.drop(*drop), FEED_TIME_COLUMNS[feed], run_time)


def land_logins(logins: DataFrame, run_time) -> DataFrame:
    """Login log: ``location`` ("province,city") split in two, ``created_at`` renamed, dated by login time."""
    parts = F.split(F.col("location"), ",")
    return (logins.withColumn("province", F.get(parts, 0)).withColumn("city", F.get(parts, 1))
                  .withColumnRenamed("created_at", "create_time")
                  .withColumns({"etl_time": _ts(run_time), "dt": F.to_date("login_time")}))


def land_categories(categories: DataFrame, run_time) -> DataFrame:
    """Product categories under the raw layer's column names; values and dangling parents stay as they came."""
    return categories.select("category_id", "category_name", "parent_id", F.col("category_level").alias("level"), "sort_order",
                             F.col("created_at").alias("create_time"), F.col("updated_at").alias("update_time"),
                             _ts(run_time).alias("etl_time"), F.to_date("created_at").alias("dt"))
