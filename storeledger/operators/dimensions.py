"""Dimensions: one row per business key as of a date.

Source feeds are change logs: a key can appear in several versions and a
version can be sent twice. ``latest_version`` keeps the newest version per key
with a grouped ``max_by`` (partial aggregation, so a hot key is pre-reduced on
the map side) instead of a per-key window.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def latest_version(df: DataFrame, key: str, version: Sequence[str] = ("updated_at",)) -> DataFrame:
    """The newest row per ``key`` by the ``version`` columns (general snapshot dimension)."""
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[F.col(c) for c in version])
    return (df.groupBy(key).agg(F.max_by(packed, order).alias("__row"))
              .select(*[F.col("__row")[c].alias(c) for c in cols]))


def dim_snapshot(df: DataFrame, key: str, columns: Sequence[str], as_of, valid_from: Column,
                 version: Sequence[str] = ("updated_at",)) -> DataFrame:
    """Rows valid on ``as_of`` (``valid_from`` on or before it), newest version per key, with ``dt``."""
    current = df.where(valid_from <= as_date(as_of)).select(*dict.fromkeys([key, *version, *columns]))
    return latest_version(current, key, version).select(*columns, as_date(as_of).alias("dt"))


USER_COLUMNS = ["user_id", "username", "email", "phone", "address", "region", "city", "user_level",
                "register_time", "last_login_time", "total_orders", "total_amount", "promotion_sensitivity"]


def dim_user(users: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Latest version of each user registered on or before ``as_of``; the password never leaves the source."""
    return dim_snapshot(users.drop("password"), "user_id", USER_COLUMNS, as_of, F.to_date("register_time"))


SUPPLIER_COLUMNS = ["supplier_id", "supplier_name", "contact_name", "contact_phone", "email", "address",
                    "region", "city", "supply_capacity", "cooperation_start_date", "credit_score",
                    "supply_stability", "avg_delivery_days"]


def dim_supplier(suppliers: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Suppliers cooperating on ``as_of``; a NULL start date excludes the supplier."""
    return dim_snapshot(suppliers, "supplier_id", SUPPLIER_COLUMNS, as_of, F.col("cooperation_start_date"))


CATEGORY_COLUMNS = ["category_id", "category_name", "parent_id", "category_level", "sort_order", "is_seasonal",
                    "season_type", "sales_volume", "sales_amount"]


def dim_category(categories: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Categories created on or before ``as_of``; names are kept exactly as stored."""
    return dim_snapshot(categories, "category_id", CATEGORY_COLUMNS, as_of, F.to_date("created_at"))


PRODUCT_COLUMNS = ["product_id", "product_name", "category_id", "supplier_id", "brand_id", "price", "stock", "unit",
                   "popularity_level", "is_seasonal", "season_type", "min_stock", "max_stock", "reorder_point",
                   "safety_stock"]


def dim_product(products: DataFrame, categories: DataFrame, suppliers: DataFrame, as_of="2023-12-31") -> DataFrame:
    """Products created on or before ``as_of`` with their category and supplier names.

    Both lookups are left joins, so a product with an unknown category or
    supplier stays with a NULL name. The category table is a small, fixed tree,
    so it is broadcast; the supplier side is left to the planner's size check.
    """
    base = dim_snapshot(products, "product_id", PRODUCT_COLUMNS, as_of, F.to_date("created_at"))
    cat = latest_version(categories.select("category_id", "category_name", "updated_at"), "category_id").drop("updated_at")
    sup = latest_version(suppliers.select("supplier_id", "supplier_name", "updated_at"), "supplier_id").drop("updated_at")
    out = (base.join(F.broadcast(cat), "category_id", "left")
               .join(sup, "supplier_id", "left"))
    return out.select("product_id", "product_name", "category_id", "category_name", "supplier_id", "supplier_name",
                      "brand_id", "price", "stock", "unit", "popularity_level", "is_seasonal", "season_type",
                      "min_stock", "max_stock", "reorder_point", "safety_stock", "dt")


# Holidays of 2023: (name, first day, duration in days).
HOLIDAYS_2023 = [
    ("New Year's Day", "2023-01-01", 1),
    ("Spring Festival", "2023-01-21", 7),
    ("Qingming Festival", "2023-04-05", 1),
    ("Labour Day", "2023-05-01", 1),
    ("Dragon Boat Festival", "2023-06-22", 1),
    ("Mid-Autumn Festival", "2023-09-29", 1),
    ("National Day", "2023-10-01", 1),
]


def holiday_days(spark, day: str, holidays=HOLIDAYS_2023) -> DataFrame:
    """One row per holiday, its date in column ``day``."""
    spans = spark.createDataFrame([(first, int(n)) for _, first, n in holidays], "first string, duration int")
    return spans.select(F.explode(F.sequence(F.to_date("first"), F.date_add(F.to_date("first"), F.col("duration") - 1))).alias(day)).distinct()


def dim_date(days: DataFrame, holidays=HOLIDAYS_2023) -> DataFrame:
    """Calendar attributes of each ``dt`` in ``days``.

    Weekday is ISO (Monday = 1). ``is_workday`` is Monday to Friday even on a
    holiday; ``year_month`` is unpadded (``2023-1``); weeks are ISO weeks.
    """
    m = F.month("dt")
    return (days.join(F.broadcast(holiday_days(days.sparkSession, "dt", holidays).withColumn("__holiday", F.lit(True))), "dt", "left")
            .select(
                F.date_format("dt", "yyyy-MM-dd").alias("date_id"),
                F.year("dt").alias("year"), m.alias("month"), F.dayofmonth("dt").alias("day"),
                F.quarter("dt").alias("quarter"), F.weekofyear("dt").alias("week_of_year"),
                (F.weekday("dt") + 1).alias("day_of_week"),
                F.upper(F.date_format("dt", "EEEE")).alias("day_name"),
                F.upper(F.date_format("dt", "MMMM")).alias("month_name"),
                F.when(m.between(3, 5), "spring").when(m.between(6, 8), "summer")
                 .when(m.between(9, 11), "autumn").otherwise("winter").alias("season"),
                (F.weekday("dt") < 5).alias("is_workday"),
                F.col("__holiday").isNotNull().alias("is_holiday"),
                F.concat_ws("-", F.year("dt"), m).alias("year_month"),
                F.concat(F.year("dt"), F.lit("-Q"), F.quarter("dt")).alias("year_quarter"), "dt"))


def assign_tiers(df: DataFrame, value: str, tiers: Sequence[tuple[float, str]], out: str) -> DataFrame:
    """Label of the largest threshold ``<= value``; NULL below every threshold or for NULL.

    The threshold table is a parameter of a handful of rows, so the lookup is a
    first-match expression rather than a join.
    """
    ordered = sorted(tiers, key=lambda t: t[0], reverse=True)
    v = F.col(value)
    expr = None
    for threshold, label in ordered:
        cond = v >= F.lit(threshold).cast(df.schema[value].dataType)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.withColumn(out, expr)


def flatten_hierarchy(nodes: DataFrame, id_col: str = "category_id", parent_col: str = "parent_id",
                      name_col: str = "category_name", inherit: str = "season_type",
                      max_rounds: int = 64) -> DataFrame:
    """Root, depth, name path and leaf flag of every node of a parent-pointer tree.

    Pointer jumping: each round joins a node's state with its current ancestor's
    state, doubling the distance covered, so a tree of depth d needs about
    log2(d) rounds of one distributed join each. A node whose parent is NULL or
    not in the table is a root. Nodes that reach a cycle get NULL root, depth,
    path and inherited value. Lineage is cut every round.
    """
    spark = nodes.sparkSession
    base = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"),
                        F.col(name_col).alias("name"), F.col(inherit).alias("inherit"))
    ids = base.select(F.col("node").alias("parent"))
    valid_parent = base.join(ids.withColumn("__ok", F.lit(True)), "parent", "left")
    state = valid_parent.select(
        "node",
        F.when(F.col("__ok"), F.col("parent")).alias("up"),
        F.col("name").alias("path"),
        F.col("node").alias("top"),
        F.lit(1).alias("depth"),
    )
    total = base.count()
    state = cut_lineage(state)
    for _ in range(max_rounds):
        pending = state.where(F.col("up").isNotNull() & (F.col("depth") <= total))
        if pending.limit(1).count() == 0:
            break
        anc = state.select(F.col("node").alias("up"), F.col("up").alias("a_up"), F.col("path").alias("a_path"),
                           F.col("top").alias("a_top"), F.col("depth").alias("a_depth"))
        stepped = (state.join(anc, "up", "left")
                   .select("node",
                           F.when(F.col("up").isNull() | (F.col("depth") > total), F.col("up"))
                            .otherwise(F.col("a_up")).alias("up"),
                           F.when(F.col("up").isNull() | (F.col("depth") > total), F.col("path"))
                            .otherwise(F.concat_ws(" > ", F.col("a_path"), F.col("path"))).alias("path"),
                           F.when(F.col("up").isNull() | (F.col("depth") > total), F.col("top"))
                            .otherwise(F.col("a_top")).alias("top"),
                           F.when(F.col("up").isNull() | (F.col("depth") > total), F.col("depth"))
                            .otherwise(F.col("depth") + F.col("a_depth")).alias("depth")))
        state = cut_lineage(stepped)
    resolved = F.col("up").isNull()
    children = base.where(F.col("parent").isNotNull()).select(F.col("parent").alias("node")).distinct()
    roots = base.select(F.col("node").alias("top"), F.col("inherit").alias("root_inherit"))
    out = (state.join(children.withColumn("__has_child", F.lit(True)), "node", "left")
                .join(roots, "top", "left"))
    return out.select(
        F.col("node").alias(id_col),
        F.when(resolved, F.col("top")).alias("root_id"),
        F.when(resolved, F.col("depth")).cast("int").alias("depth"),
        F.when(resolved, F.col("path")).alias("path"),
        F.col("__has_child").isNull().alias("is_leaf"),
        F.when(resolved, F.col("root_inherit")).alias("root_" + ("season" if inherit == "season_type" else inherit)),
    )
