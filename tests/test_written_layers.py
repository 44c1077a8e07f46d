"""Layers built from written layers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from storeledger.plans import layer_jobs, queries
from storeledger.sources import io

from test_ranges_and_reruns import _tables


def _order(n, day, product, amount, status=3, changed=None):
    when = dt.datetime(2023, 5, day, 9)
    return (dict(order_id=n, order_status=status, created_at=when, updated_at=changed or when),
            dict(detail_id=n, order_id=n, product_id=product, quantity=1, total_price=Decimal(amount)))


def _shop(spark, folder, *orders):
    return _tables(spark, folder, shop_orders=[o for o, _ in orders], order_details=[line for _, line in orders],
                   products=[dict(product_id=1, category_id=7)])


def _layers(spark, out):
    return [{tuple(r) for r in spark.read.parquet(f"{out}/{name}").where("line_count > 0").collect()} for name in ("product_day", "category_month")]


def test_restated_layers_equal_a_rebuild(spark, tmp_path):
    out, late = str(tmp_path / "out"), dt.datetime(2023, 6, 2)
    first = [_order(1, 1, 1, 10), _order(2, 1, 2, 20), _order(3, 2, 1, 30)]
    run = lambda orders, name, target=out: {(r.layer, str(r.period), r.id, int(r.old_sales), int(r.new_sales)) for r in layer_jobs.restate_daily_sales(
        spark, _shop(spark, tmp_path / name, *orders), target, "2023-06-01 00:00:00").collect()}
    assert run(first, "a") == set()
    cancelled = _order(2, 1, 2, 20, status=4, changed=late)
    second = [first[0], cancelled, first[2], _order(4, 2, 1, 5, changed=late), _order(5, 3, 2, 7, changed=late)]
    assert run(second, "b") == {("product_day", "2023-05-01", 2, 20, 0), ("product_day", "2023-05-02", 1, 30, 35), ("product_day", "2023-05-03", 2, 0, 7),
                                ("category_month", "2023-05-01", 7, 40, 45), ("category_month", "2023-05-01", None, 20, 7)}
    assert run(second, "b") == set()
    run(second, "b", str(tmp_path / "anew"))
    assert _layers(spark, out) == _layers(spark, str(tmp_path / "anew"))


def test_reads_only_the_partitions_asked_for(spark, tmp_path):
    rows = spark.createDataFrame([(n, dt.date(2023, 5, n)) for n in range(1, 9)], "id long, dt date")
    io.write_partitions(rows, str(tmp_path))
    for asked, want in ((dict(start="2023-05-03", end="2023-05-04"), [3, 4]), (dict(only=[dt.date(2023, 5, 8)]), [8]), (dict(only=[]), [])):
        got = io.read_table(spark, str(tmp_path), rows, **asked)
        assert sorted(r.id for r in got.collect()) == want and len(got.inputFiles()) >= len(want)
        assert "PartitionFilters: []" not in got._jdf.queryExecution().executedPlan().toString()


def test_tables_are_found_by_name(spark, tmp_path, data_dir):
    rows = spark.createDataFrame([(1, "a", dt.date(2023, 5, 1)), (2, None, None)], "id long, name string, dt date")
    folder = str(tmp_path / "t")
    io.write_partitions(rows, folder)
    for _ in range(2):
        io.register_tables(spark, "found_by_name", {"t": (folder, rows, "dt")})
    assert {tuple(r) for r in spark.newSession().table("found_by_name.t").collect()} == {tuple(r) for r in rows.collect()}
    io.write_partitions(rows.limit(1).selectExpr("id + 2 AS id", "name", "date_add(dt, 1) AS dt"), folder)
    io.register_tables(spark, "found_by_name", {"t": (folder, rows, "dt")})
    assert spark.newSession().table("found_by_name.t").count() == 3


def test_raw_layer_by_name(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {(r.source_table, r.column_name): r for r in queries.register_layer_tables(spark, root).collect()}
    for name in ("shop_users", "promotions"):
        source = spark.read.parquet(f"{root}/{name}.parquet").drop("password")
        own = [r for (table, _), r in got.items() if table == name]
        assert [r.column_name for r in sorted(own, key=lambda r: r.position)] == [*source.columns, "etl_time", "dt"]
        assert {r.row_count for r in own} == {source.count()}
        assert [r.column_name for r in own if r.is_partition] == ["dt"]
        for column, kind in source.dtypes:
            assert got[name, column].data_type == kind and got[name, column].filled_count == source.where(source[column].isNotNull()).count()
