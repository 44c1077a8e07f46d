"""Jobs that build written layers from the written layers below them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.metrics import attach_row
from ..operators import facts, landing, payments, sales_layers
from ..session import cut_lineage
from ..sources import io
from ..sources.tables import load_tables
from .jobs import SHOP_FEEDS, land_source_tables


def restate_daily_sales(spark: SparkSession, root: str, out_root: str, since="2023-12-01 00:00:00") -> DataFrame:
    """Merge changed orders into the written sales layers and list every figure that changed.

    ``out_root`` holds ``order_lines`` and ``product_day`` by day and ``category_month`` by
    month. The first run builds them from the orders changed before ``since``. Each run takes
    the orders changed after the time it finds in ``progress``, replaces their lines, rebuilds
    the days these fall on from the written lines, then the months from the written days.
    An order is taken to stay on its day. After a failure, the next run merges the same orders again.
    """
    t = load_tables(spark, root)
    source = sales_layers.sales_lines(t.shop_orders, t.order_details)
    lines, days, months = (f"{out_root}/{name}" for name in ("order_lines", "product_day", "category_month"))

    def product_days(only: list | None = None) -> DataFrame:
        return sales_layers.product_days(io.read_table(spark, lines, source, only=only))

    def category_months(only: list | None = None) -> DataFrame:
        written = io.read_table(spark, days, product_days())
        if only is not None:
            written = written.where(reduce(lambda a, b: a | b, [F.col("dt").between(m, F.last_day(F.lit(m))) for m in only], F.lit(False)))
        return sales_layers.category_months(written, t.products)

    version = io.latest_version(spark, f"{out_root}/progress")
    if version is None:
        start = F.lit(since).cast("timestamp")
        io.write_partitions(source.where(F.col("changed_at") < start), lines)
        io.write_partitions(product_days(), days)
        io.write_partitions(category_months(), months, ["month"])
        seen = spark.range(1).select((start - F.expr("interval 1 microsecond")).alias("seen"))
    else:
        seen = spark.read.parquet(f"{out_root}/progress/version={version}")

    changed = cut_lineage(attach_row(source, seen).where(F.col("changed_at") > F.col("seen")).drop("seen"))
    touched = sorted(r["dt"] for r in changed.select("dt").distinct().collect())  # at most one row for each calendar day
    touched_months = sorted({day.replace(day=1) for day in touched})
    old_days = cut_lineage(io.read_table(spark, days, product_days(), only=touched))
    old_months = cut_lineage(io.read_table(spark, months, category_months(), only=touched_months, partition="month"))
    kept = io.read_table(spark, lines, source, only=touched).join(changed.select("order_id").distinct(), "order_id", "left_anti")
    io.write_partitions(cut_lineage(kept.unionByName(changed)), lines)
    io.write_partitions(product_days(touched), days)
    io.write_partitions(category_months(touched_months), months, ["month"])
    (attach_row(seen, changed.agg(F.max("changed_at").alias("latest"))).select(F.coalesce("latest", "seen").alias("seen"))
     .write.mode("overwrite").parquet(f"{out_root}/progress/version={(version or 0) + 1}"))
    return sales_layers.restated({
        "product_day": (old_days, io.read_table(spark, days, old_days, only=touched), "product_id", "dt"),
        "category_month": (old_months, io.read_table(spark, months, old_months, only=touched_months, partition="month"), "category_id", "month")})


def payment_warehouse_run(spark: SparkSession, root: str, out_root: str, run_time="2024-01-01 00:00:00") -> DataFrame:
    """Run the payment side: land both feeds, set rows without an order aside, write both facts and the daily takings."""
    t = load_tables(spark, root)
    kept = {}
    for feed in ("payments", "refunds"):
        landed = io.replace_table(landing.land_feed(t.get(feed), feed, run_time), f"{out_root}/ods/{feed}", ["dt"])
        kept[feed], orphans = payments.split_by_order(landed, t.shop_orders)
        io.replace_table(orphans, f"{out_root}/quarantine/{feed}")
    paid = io.replace_table(facts.fact_payment(kept["payments"]), f"{out_root}/dwd/fact_payment", ["dt"])
    back = io.replace_table(facts.fact_refund(kept["refunds"]), f"{out_root}/dwd/fact_refund", ["dt"])
    return io.replace_table(payments.takings_daily(paid, back), f"{out_root}/dws/takings_daily", ["dt"])


def register_raw_layer(spark: SparkSession, root: str, out_root: str, database: str, run_time="2024-01-01 00:00:00") -> DataFrame:
    """Land the shop feeds, make them tables of ``database`` and describe every column as a query by name sees it."""
    land_source_tables(spark, root, out_root, run_time)
    t = load_tables(spark, root)
    landed = {feed: landing.land_feed(t.get(feed), feed, run_time) for feed in SHOP_FEEDS}
    io.register_tables(spark, database, {feed: (f"{out_root}/ods/{feed}", df, "dt") for feed, df in landed.items()})
    described = []
    for feed in SHOP_FEEDS:
        table = spark.table(f"`{database}`.`{feed}`")
        counts = table.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in table.columns])
        columns = [F.struct(F.lit(name).alias("column_name"), F.lit(n).alias("position"), F.lit(kind).alias("data_type"),
                            F.lit(name == "dt").alias("is_partition"), F.col(name).alias("filled_count"))
                   for n, (name, kind) in enumerate(table.dtypes, 1)]
        described.append(counts.select("__rows", F.explode(F.array(*columns)).alias("c")).select(
            F.lit(feed).alias("source_table"), "c.column_name", "c.position", "c.data_type", "c.is_partition",
            F.col("__rows").alias("row_count"), "c.filled_count"))
    return reduce(DataFrame.unionByName, described)
