"""Jobs that write: landing, the full warehouse run, serving copies, exports and upkeep.

Every job takes its output root as an argument and writes partitioned Parquet
with dynamic overwrite, so reruns replace what they wrote before instead of
adding rows. Returned frames are read back from what was written.
"""

from __future__ import annotations

import calendar
import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.metrics import attach_row
from ..operators import clickstream, facts, landing, marts, purchasing, quality, rules, summaries
from ..operators.dimensions import as_date
from ..session import cut_lineage, ensure_utc
from ..sources import io
from ..sources.tables import load_tables
from .layers import Layers, balance_start
from . import queries as Q

SHOP_FEEDS = ("shop_users", "supplier_profiles", "products", "shop_orders", "order_details", "promotions",
              "inventory_logs", "price_history")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _in_range(df: DataFrame, col: str, start, end) -> DataFrame:
    return df.where(F.col(col).between(as_date(start), as_date(end)))


def land_source_tables(spark: SparkSession, root: str, out_root: str, run_time="2024-01-01 00:00:00",
                       feeds=SHOP_FEEDS, start=None, end=None) -> DataFrame:
    """Land the shop feeds into ``out_root/ods/<feed>`` partitioned by business date.

    Only partitions present in the landed rows are replaced. With ``start`` and
    ``end`` only rows dated in that range land. Returns the rows that this run
    landed per feed and dt; partitions of earlier runs do not count.
    """
    t = load_tables(spark, root)
    counts = []
    for feed in feeds:
        landed = landing.land_feed(t.get(feed), feed, run_time)
        if start is not None:
            landed = _in_range(landed, "dt", start, end)
        io.write_partitions(landed, f"{out_root}/ods/{feed}")
        counts.append(landed.groupBy("dt").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(feed).alias("source_table"), "dt", "row_count"))
    return _union(counts)


def land_payment_refund_feeds(spark: SparkSession, root: str, out_root: str, run_time="2024-01-01 00:00:00",
                              run_date="2024-01-01") -> DataFrame:
    """Land payments and refunds by business date and keep a dated archive copy of each feed."""
    t = load_tables(spark, root)
    counts = []
    for feed in ("payments", "refunds"):
        landed = landing.land_feed(t.get(feed), feed, run_time)
        io.write_partitions(landed, f"{out_root}/ods/{feed}")
        io.archive_snapshot(landed, f"{out_root}/archive", feed, run_date)
        counts.append(landed.groupBy("dt").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(feed).alias("feed"), "dt", "row_count"))
    return _union(counts)


def export_user_order_stats(spark: SparkSession, root: str, out_root: str, run_date="2024-01-01",
                            jdbc_url: str | None = None, jdbc_table: str = "user_order_stats") -> DataFrame:
    """Per user and order day statistics, archived under ``user_order_stats/yyyyMMdd`` and, given a URL, appended to a database."""
    t = load_tables(spark, root)
    stats = summaries.user_order_stats(t.order_details, t.shop_orders)
    path = io.archive_snapshot(stats, f"{out_root}/archive", "user_order_stats", run_date)
    written = spark.read.parquet(path)
    if jdbc_url:
        io.write_jdbc(written, jdbc_url, jdbc_table)
    return written


def clickstream_daily_job(spark: SparkSession, root: str, out_root: str, dt: str = "2023-12-31") -> DataFrame:
    """Clean one arrival day of clicks, then write its session rows and transition counts under that day."""
    t = load_tables(spark, root)
    day = t.user_behavior.where(F.col("dt") == F.lit(dt))
    clean = cut_lineage(clickstream.clean_events(day))
    sessions = clickstream.session_activity(clean).withColumn("dt", F.lit(dt))
    transitions = clickstream.behavior_transitions(clean).withColumn("dt", F.lit(dt))
    io.write_partitions(sessions, f"{out_root}/dws/session_activity")
    io.write_partitions(transitions, f"{out_root}/dws/behavior_transitions")
    return (io.read_written(spark, f"{out_root}/dws/session_activity", sessions).where(F.col("dt") == F.lit(dt))
            .select("user_id", "session_id", "window_start", "window_end", "actions", "behaviors",
                    "session_start", "session_end", F.col("dt").cast("string").alias("dt")))


def quality_report(spark: SparkSession, root: str, out_root: str, run_date="2024-01-01") -> DataFrame:
    """Run all checks and write one results table partitioned by ``run_date``; failures are rows, not errors."""
    parts = [Q.table_volume_check(spark, root), Q.duplicate_key_check(spark, root), Q.completeness_check(spark, root),
             Q.orphan_reference_check(spark, root), Q.summary_totals_check(spark, root), Q.field_rule_check(spark, root)]
    report = _union([p.select(*quality.RESULT_COLUMNS) for p in parts]).withColumn("run_date", as_date(run_date))
    path = f"{out_root}/quality/results"
    io.write_partitions(report, path, ("run_date",))
    return (io.read_written(spark, path, report).where(F.col("run_date") == as_date(run_date))
            .select("run_date", *quality.RESULT_COLUMNS))


def merge_stock_snapshot(spark: SparkSession, root: str, snapshot_root: str) -> DataFrame:
    """Upsert ledger stock into a versioned snapshot table; returns the actions of this merge.

    Versions live in ``snapshot_root/version=<n>``. The newest version (or the
    products' own stock when there is none) is compared with the ledger; the
    merged snapshot is written as the next version, so the table read is never
    the one overwritten.
    """
    t = load_tables(spark, root)
    version = io.latest_version(spark, snapshot_root)
    current = t.products if version is None else spark.read.parquet(f"{snapshot_root}/version={version}")
    actions = cut_lineage(rules.refresh_stock(current.select("product_id", "stock"), t.inventory_logs, t.products))
    actions.select("product_id", F.col("stock").cast("int").alias("stock")).write.mode("overwrite").parquet(
        f"{snapshot_root}/version={(version or 0) + 1}")
    return actions


def land_category_feed(spark: SparkSession, root: str, out_root: str, run_time="2024-01-01 00:00:00",
                       run_date="2024-01-01") -> DataFrame:
    """Land the category feed by business date and keep a dated archive copy; returns the landed rows."""
    landed = landing.land_categories(load_tables(spark, root).product_categories, run_time)
    io.archive_snapshot(landed, f"{out_root}/archive", "product_categories", run_date)
    return io.replace_table(landed, f"{out_root}/ods/product_categories", ["dt"])


def purchase_warehouse_run(spark: SparkSession, root: str, out_root: str, run_time="2024-01-01 00:00:00") -> DataFrame:
    """Run the purchasing side: land both feeds, set items without an order aside, write lines and the supplier summary."""
    t = load_tables(spark, root)
    orders = io.replace_table(landing.land(t.purchase_orders, "order_date", run_time), f"{out_root}/ods/purchase_orders", ["dt"])
    items = io.replace_table(t.purchase_order_items.withColumn("etl_time", F.lit(run_time).cast("timestamp")),
                             f"{out_root}/ods/purchase_order_items")
    io.replace_table(purchasing.items_without_order(orders, items), f"{out_root}/quarantine/purchase_order_items")
    lines = io.replace_table(purchasing.supplier_order_lines(orders, items), f"{out_root}/dwd/supplier_order_lines", ["order_date"])
    return io.replace_table(purchasing.supplier_orders_monthly(orders, lines), f"{out_root}/dws/supplier_orders_monthly", ["month"])


def order_layer(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order with its change time, its lines' count and quantity, and its day ``dt``."""
    per = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("quantity"))
    return orders.join(per, "order_id", "left").select(
        "order_id", "user_id", "order_status", "total_amount", "actual_amount",
        F.coalesce("updated_at", "created_at").alias("changed_at"), F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"), F.to_date("created_at").alias("dt"))


def merge_changed_orders(spark: SparkSession, root: str, out_root: str, since="2023-12-01 00:00:00") -> DataFrame:
    """Bring the order layer under ``out_root`` up to date, rewriting only the days that changed orders fall on.

    The first run builds the layer from the orders changed before ``since``. Each run then
    merges what changed after the time it finds in ``out_root/progress`` and leaves the
    latest change time there. Returns one row per rewritten day.
    """
    t = load_tables(spark, root)
    source = order_layer(t.shop_orders, t.order_details)
    layer = f"{out_root}/orders"
    version = io.latest_version(spark, f"{out_root}/progress")
    if version is None:
        start = F.lit(since).cast("timestamp")
        io.replace_table(source.where(F.col("changed_at") < start), layer, ["dt"])
        seen = spark.range(1).select((start - F.expr("interval 1 microsecond")).alias("seen"))
    else:
        seen = spark.read.parquet(f"{out_root}/progress/version={version}")
    changed = cut_lineage(attach_row(source, seen).where(F.col("changed_at") > F.col("seen")).drop("seen"))
    days = changed.select("dt").distinct()
    kept = (io.read_written(spark, layer, source).select(*source.columns).join(F.broadcast(days), "dt", "left_semi")
            .join(changed.select("order_id"), "order_id", "left_anti"))
    merged = cut_lineage(changed.withColumn("__new", F.lit(1)).unionByName(kept.withColumn("__new", F.lit(0))))
    io.write_partitions(merged.drop("__new"), layer)
    latest = changed.agg(F.max("changed_at").alias("__latest"))
    (attach_row(seen, latest).select(F.coalesce("__latest", "seen").alias("seen"))
     .write.mode("overwrite").parquet(f"{out_root}/progress/version={(version or 0) + 1}"))
    return merged.groupBy("dt").agg(
        F.sum("__new").alias("merged_count"), F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"), F.sum("actual_amount").cast("decimal(22,2)").alias("actual_amount"),
        F.sum("line_count").alias("line_count"), F.sum("quantity").alias("quantity"))


# ---- the warehouse run ------------------------------------------------------

SUMMARIES = ("user_behavior_daily", "product_sales_daily", "supplier_performance_daily", "promotion_effect_daily")
MARTS = ("user_value_mart", "promo_sensitivity_mart", "user_spend_trend", "hot_product_rank", "category_sales_mart",
         "supplier_score_rank", "supplier_delivery_monthly", "promotion_effect_rank", "promotion_customer_mart",
         "inventory_health_daily", "inventory_turnover_monthly", "operations_overall_daily", "operations_trend_monthly")
MONTHLY_MARTS = ("user_spend_trend", "supplier_delivery_monthly", "inventory_turnover_monthly", "operations_trend_monthly")


def _date(day) -> _dt.date:
    return _dt.date.fromisoformat(str(day)[:10])


def _shared_layers(spark: SparkSession, root: str, start, end) -> Layers:
    """Layers for ``[start, end]`` whose shared frames are computed once.

    Lookups know every user, product and supplier, and balances run to the end of the last
    month, so that a range ending in mid-month has the same rows as a longer one.
    """
    last = _date(end)
    lay = Layers(load_tables(spark, root), start=balance_start(start), end=str(last.replace(day=calendar.monthrange(last.year, last.month)[1])))
    for name in ("dim_user", "dim_product", "fact_order", "fact_order_line", "order_line_context", "stock_daily_balance",
                 "product_sales_daily", "user_behavior_daily", "supplier_daily_counts"):
        lay.__dict__[name] = cut_lineage(getattr(lay, name))
    return lay


def base_tables(lay: Layers, end) -> dict[str, DataFrame]:
    """Dimensions as of ``end``, facts and daily summaries."""
    then = Layers(lay.t, as_of=str(end))
    return {
        "dim_user": then.dim_user, "dim_product": then.dim_product, "dim_supplier": then.dim_supplier, "dim_category": then.dim_category,
        "fact_order": then.fact_order, "fact_order_line": lay.fact_order_line, "fact_stock_movement": lay.fact_stock_movement,
        "fact_price_change": facts.fact_price_change(lay.t.price_history, lay.t.products),
        **{name: getattr(lay, name) for name in (*SUMMARIES, "order_summary", "stock_daily_balance", "promotion_customers_daily")},
        "inventory_turnover_summary": summaries.inventory_turnover_summary(lay.fact_stock_movement, lay.order_line_context, then.dim_product, end),
    }


def daily_marts(days: Callable[[str], DataFrame], lay: Layers, start, end) -> dict[str, DataFrame]:
    """Marts by day. ``days`` gives a summary's rows of the range; only stock health looks further back."""
    return {
        "user_value_mart": marts.user_value_mart(days("user_behavior_daily"), start, end),
        "promo_sensitivity_mart": marts.promo_sensitivity_mart(days("user_behavior_daily"), start, end),
        "hot_product_rank": marts.hot_product_rank(days("product_sales_daily"), start, end),
        "category_sales_mart": marts.category_sales_mart(days("product_sales_daily"), lay.dim_category, start, end),
        "supplier_score_rank": marts.supplier_score_rank(days("supplier_performance_daily"), start, end),
        "promotion_effect_rank": marts.promotion_effect_rank(days("promotion_effect_daily"), start, end),
        "promotion_customer_mart": marts.promotion_customer_mart(days("promotion_customers_daily"), start, end),
        "inventory_health_daily": marts.inventory_health_daily(days("stock_daily_balance"), lay.product_sales_daily, start, end),
    }


def overview_marts(days: Callable[[str], DataFrame], lay: Layers, start, end) -> dict[str, DataFrame]:
    """The daily overview, which needs the stock health of the range, and the marts by month, which compare with earlier months."""
    first = F.trunc(as_date(start), "month")
    return {
        "operations_overall_daily": marts.operations_overall_daily(days("user_behavior_daily"), days("order_summary"), days("inventory_health_daily"),
                                                                   days("supplier_performance_daily"), start, end),
        "user_spend_trend": marts.user_spend_trend(lay.user_behavior_daily, lay.dim_user, start, end),
        "supplier_delivery_monthly": marts.supplier_delivery_monthly(lay.supplier_daily_counts, start, end),
        "inventory_turnover_monthly": _in_range(marts.inventory_turnover_monthly(lay.stock_daily_balance, lay.product_sales_daily, lay.t.products),
                                                "month", first, end),
        "operations_trend_monthly": _in_range(marts.operations_trend_monthly(lay.order_summary, str(end)[:7]), "month", first, end),
    }


def daily_warehouse_run(spark: SparkSession, root: str, out_root: str, start="2023-12-01", end="2023-12-31",
                        run_time="2024-01-01 00:00:00") -> DataFrame:
    """Run all layers for ``[start, end]`` in dependency order and write each table by ``dt`` (or month).

    Only partitions inside the range are written. History before ``start`` is read from the
    sources wherever a rule looks back; the marts by day are built from the summaries just
    written. Every table is in the catalogue afterwards, in a database for each layer
    (``ods``, ``dim``, ``dwd``, ``dws``, ``ads``). Returns rows per table and partition written.
    """
    ensure_utc(spark)
    landed = land_source_tables(spark, root, out_root, run_time, start=start, end=end)
    lay = _shared_layers(spark, root, start, end)
    written: dict[str, tuple[str, DataFrame, str]] = {}
    catalogue: dict[str, dict] = {"ods": {feed: (f"{out_root}/ods/{feed}", landing.land_feed(lay.t.get(feed), feed, run_time), "dt") for feed in SHOP_FEEDS}}

    def days(name: str) -> DataFrame:
        path, like, partition = written[name]
        return io.read_table(spark, path, like, _date(start).replace(day=1) if partition == "month" else start, end, partition=partition)

    def write(tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            partition = "month" if name in MONTHLY_MARTS else "dt"
            layer = "ads" if name in MARTS else {"dim": "dim", "fact": "dwd"}.get(name.split("_")[0], "dws")
            written[name] = catalogue.setdefault(layer, {})[name] = (f"{out_root}/{layer}/{name}", df, partition)
            io.write_partitions(df if partition == "month" else _in_range(df, "dt", start, end), written[name][0], (partition,))

    write(base_tables(lay, end))
    write(daily_marts(days, lay, start, end))
    write(overview_marts(days, lay, start, end))
    for layer, tables in catalogue.items():
        io.register_tables(spark, layer, tables)
    counts = [days(name).groupBy(F.col(partition).cast("date").alias("dt")).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "dt", "row_count") for name, (_, _, partition) in written.items()]
    return _union([landed.withColumnRenamed("source_table", "table_name"), *counts])


def publish_serving_slice(spark: SparkSession, root: str, target_root: str, dt="2023-12-31", fmt: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """Publish one day's slice (the month's for monthly marts) of four summaries and thirteen marts.

    The slice replaces the same slice in the target; a failed write fails the job.
    """
    day = _date(dt)
    lay = _shared_layers(spark, root, day.replace(day=1), day)
    outputs = {name: getattr(lay, name) for name in (*SUMMARIES, "order_summary", "stock_daily_balance", "promotion_customers_daily")}
    outputs |= daily_marts(outputs.get, lay, day, day)
    outputs |= overview_marts(outputs.get, lay, day, day)
    slices = {}
    for name in SUMMARIES + MARTS:
        column, first = ("month", day.replace(day=1)) if name in MONTHLY_MARTS else ("dt", day)
        slices[name] = (outputs[name].where(F.col(column) == F.lit(first)), first)
    io.publish(slices, target_root, fmt, options)
    counts = []
    for name, (df, first) in slices.items():
        counts.append(spark.read.format(fmt).schema(df.schema).load(io.slice_path(target_root, name, first))
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), F.lit(first).alias("slice_start"), "row_count"))
    return _union(counts)


# Days a partition is kept, by layer, for full and for incremental tables (None: kept forever).
RETENTION_FULL = {"ODS": 90, "DWD": 30, "DWM": 30, "DWS": 60, "ADS": 90, "DIM": 360}
RETENTION_INCREMENT = {"ODS": None, "DWD": 365, "DWM": 180, "DWS": 730, "ADS": 730, "DIM": 730}


def expire_partitions(spark: SparkSession, tables: list[tuple[str, str, str, str]], as_of, archive_root: str,
                      dry_run: bool = True, owned_roots: tuple[str, ...] = ()) -> DataFrame:
    """Archive, then drop, partitions older than each layer's retention; a dry run only lists them.

    ``tables`` holds ``(table_name, path, layer, kind)`` with kind ``full`` or
    ``increment``. A partition expires when ``dt < as_of - retention``. Each
    expiring partition is copied to ``archive_root/<table>/dt=<day>`` first. Only
    tables under one of ``owned_roots`` (folders this run created) are dropped.
    """
    frames = []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name, path, layer, kind in tables:
        keep = (RETENTION_FULL if kind == "full" else RETENTION_INCREMENT)[layer]
        if keep is None:
            continue
        cutoff = F.date_sub(as_date(as_of), keep)
        expiring = (spark.read.parquet(path).where(F.col("dt") < cutoff)
                    .groupBy("dt").agg(F.count(F.lit(1)).alias("row_count")))
        found = [(name, r["dt"], r["row_count"]) for r in expiring.collect()]  # one row per expiring day, counted before it goes
        days = [d for _, d, _ in found]
        if not dry_run and days:
            if not any(path.startswith(r) for r in owned_roots):
                raise PermissionError(f"{path} was not created by this run; not dropping its partitions")
            rows = spark.read.parquet(path).where(F.col("dt").isin(days))
            io.write_partitions(rows, f"{archive_root}/{name}")
            for d in days:
                p = jvm.org.apache.hadoop.fs.Path(f"{path}/dt={d}")
                p.getFileSystem(conf).delete(p, True)
        frames.append(spark.createDataFrame(found, "table_name string, dt date, row_count bigint")
                      .select("table_name", "dt", "row_count",
                              F.lit("would_drop" if dry_run else "dropped").alias("action")))
    if not frames:
        return spark.createDataFrame([], "table_name string, dt date, row_count bigint, action string")
    return _union(frames)


def expire_old_partitions(spark: SparkSession, root: str, out_root: str, as_of="2023-12-31",
                          dry_run: bool = True) -> DataFrame:
    """Land the order, line and click feeds and their facts into ``out_root``, then expire by retention."""
    t = load_tables(spark, root)
    lay = Layers(t)
    written = {
        "ods_shop_orders": (landing.land_feed(t.shop_orders, "shop_orders", "2024-01-01 00:00:00"), "ODS"),
        "ods_order_details": (landing.land_feed(t.order_details, "order_details", "2024-01-01 00:00:00"), "ODS"),
        "ods_user_behavior": (t.user_behavior.withColumn("dt", F.to_date("dt")), "ODS"),
        "dwd_fact_order": (lay.fact_order, "DWD"),
        "dwd_fact_order_line": (lay.fact_order_line, "DWD"),
        "dwd_clean_behavior": (clickstream.clean_events(t.user_behavior).withColumn("dt", F.to_date("dt")), "DWD"),
    }
    specs = []
    for name, (df, layer) in written.items():
        path = f"{out_root}/tables/{name}"
        io.write_partitions(df, path)
        specs.append((name, path, layer, "increment"))
    return expire_partitions(spark, specs, as_of, f"{out_root}/expired", dry_run, owned_roots=(out_root,))
