"""The warehouse run and the serving slices against each table's own query, for days in mid-month."""

from __future__ import annotations

import datetime as dt

from storeledger.plans import jobs, queries
from storeledger.sources import io

DAY = dt.date(2023, 6, 15)


def _rows(df, column, first):
    return sorted(map(str, df.where(df[column] == first).select(*sorted(df.columns)).collect()))


def _query(spark, root, name):
    return queries.operations_trend_monthly(spark, root, "2023-06") if name == "operations_trend_monthly" else getattr(queries, name)(spark, root)


def test_slices_equal_their_queries(spark, data_dir, tmp_path):
    root, target = f"{data_dir}/sf0.001", str(tmp_path)
    counts = {r.table_name: r for r in jobs.publish_serving_slice(spark, root, target, DAY).collect()}
    assert set(counts) == {*jobs.SUMMARIES, *jobs.MARTS}
    for name in ("inventory_turnover_monthly", "inventory_health_daily", "supplier_delivery_monthly", "user_spend_trend", "hot_product_rank"):
        column, first = ("month", DAY.replace(day=1)) if name in jobs.MONTHLY_MARTS else ("dt", DAY)
        want = _rows(_query(spark, root, name), column, first)
        assert want and _rows(spark.read.parquet(io.slice_path(target, name, first)), column, first) == want
        assert counts[name].slice_start == first and counts[name].row_count == len(want)


def test_range_equals_its_days(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path)
    counts = sorted(jobs.daily_warehouse_run(spark, root, out, DAY - dt.timedelta(days=1), DAY).collect())
    compared = ("fact_order", "product_sales_daily", "stock_daily_balance", "inventory_health_daily", "operations_overall_daily")
    layer = {"fact_order": "dwd", "product_sales_daily": "dws", "stock_daily_balance": "dws"}
    read = lambda name: _rows(spark.read.parquet(f"{out}/{layer.get(name, 'ads')}/{name}"), "dt", DAY)
    before = {name: read(name) for name in compared}
    again = jobs.daily_warehouse_run(spark, root, out, DAY, DAY).collect()
    assert sorted(again) == [r for r in counts if r.dt == DAY or r.dt.day == 1]
    for name in compared:
        assert before[name] and before[name] == read(name)
        assert name == "fact_order" or before[name] == _rows(_query(spark, root, name), "dt", DAY)
    by_name = spark.newSession().table("dws.product_sales_daily")
    assert by_name.where(f"dt = '{DAY}'").count() == len(before["product_sales_daily"])
