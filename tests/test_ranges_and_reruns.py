"""Dates outside the usual range, and jobs that run twice with fewer rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from storeledger.plans import jobs, queries
from storeledger.plans.layers import balance_start
from storeledger.sources import io
from storeledger.sources.tables import SOURCE_TABLES, schema_of


def _tables(spark, folder, **rows):
    """Write source tables; rows are dicts and missing columns are NULL."""
    for name in SOURCE_TABLES:
        schema = schema_of(name)
        values = [tuple(row.get(c) for c in schema.names) for row in rows.get(name, [])]
        spark.createDataFrame(values, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_sales_of_a_new_product_stay(spark, tmp_path):
    day = dt.datetime(2024, 3, 5, 12)
    root = _tables(spark, tmp_path,
                   products=[dict(product_id=1, category_id=9, created_at=dt.datetime(2024, 2, 1), updated_at=day)],
                   shop_orders=[dict(order_id=1, user_id=1, order_status=3, created_at=day, updated_at=day)],
                   order_details=[dict(detail_id=1, order_id=1, product_id=1, quantity=2, created_at=day, updated_at=day)])
    assert [(r.product_id, r.dt, r.total_quantity) for r in queries.product_sales_daily(spark, root).collect()] == [(1, day.date(), 2)]


def test_user_registered_late_is_counted(spark, tmp_path):
    when = dt.datetime(2024, 1, 2, 8)
    root = _tables(spark, tmp_path, shop_users=[dict(user_id=1, register_time=when, updated_at=when)])
    got = queries.buyer_overview_daily(spark, root, "2024-01-01", "2024-01-03").collect()
    assert sorted((str(r.day), r.total_users, r.new_users) for r in got) == [("2024-01-01", 0, 0), ("2024-01-02", 1, 1), ("2024-01-03", 1, 0)]


def test_balances_begin_early_enough():
    assert balance_start("2023-12-15") == "2023-11-01"
    assert balance_start("2022-01-10") == "2022-01-01"
    assert balance_start("2021-06-15") == "2021-05-01"


def test_monthly_turnover_is_the_same_from_any_start(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    whole = {tuple(r) for r in queries.inventory_turnover_monthly(spark, folder).collect() if r.month >= dt.date(2023, 6, 1)}
    assert whole
    assert {tuple(r) for r in queries.inventory_turnover_monthly(spark, folder, start="2023-06-10").collect()} == whole


def test_second_landing_counts_its_own_rows(spark, tmp_path):
    first, second = dt.datetime(2023, 5, 1, 9), dt.datetime(2023, 5, 2, 9)
    out = str(tmp_path / "out")
    full = _tables(spark, tmp_path / "full", payments=[dict(payment_id=1, create_time=first), dict(payment_id=2, create_time=second)])
    less = _tables(spark, tmp_path / "less", payments=[dict(payment_id=2, create_time=second)])
    assert {(r.feed, r.dt.day, r.row_count) for r in jobs.land_payment_refund_feeds(spark, full, out).collect()} == {("payments", 1, 1), ("payments", 2, 1)}
    assert {(r.feed, r.dt.day, r.row_count) for r in jobs.land_payment_refund_feeds(spark, less, out).collect()} == {("payments", 2, 1)}
    assert [r.payment_id for r in spark.read.parquet(f"{out}/archive/payments/20240101").collect()] == [2]


def test_an_empty_slice_replaces_the_old_one(spark, tmp_path):
    day, target = dt.date(2023, 5, 1), str(tmp_path)
    rows = spark.createDataFrame([(1, day)], "product_id long, dt date")
    io.publish({"sales": (rows, day)}, target)
    served = spark.read.parquet(io.slice_path(target, "sales", day))
    assert served.columns == rows.columns and served.count() == 1
    io.publish({"sales": (rows.where("false"), day)}, target)
    assert spark.read.parquet(io.slice_path(target, "sales", day)).count() == 0


def test_expired_partitions_are_archived_and_gone(spark, tmp_path):
    out = str(tmp_path)
    io.write_partitions(spark.createDataFrame([(1, dt.date(2020, 1, 1)), (2, dt.date(2023, 12, 1))], "id long, dt date"), f"{out}/orders")
    specs = [("orders", f"{out}/orders", "DWD", "increment")]
    got = jobs.expire_partitions(spark, specs, "2023-12-31", f"{out}/expired", dry_run=False, owned_roots=(out,)).collect()
    assert [(r.dt.year, r.row_count, r.action) for r in got] == [(2020, 1, "dropped")]
    assert [r.id for r in spark.read.parquet(f"{out}/orders").collect()] == [2]
    assert [r.id for r in spark.read.parquet(f"{out}/expired/orders").collect()] == [1]
