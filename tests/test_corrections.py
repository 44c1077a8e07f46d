"""Hand-computed cases: missing start dates, offers above the list price, shares at the tolerance."""

from __future__ import annotations

import datetime as dt

from storeledger.operators import rules


def test_supplier_without_start_date_has_no_stability(spark):
    rows = [(1, None, 90, dt.datetime(2023, 1, 1)), (2, dt.date(2013, 1, 1), 80, dt.datetime(2023, 1, 1)), (3, dt.date(2013, 1, 1), None, dt.datetime(2023, 1, 1))]
    suppliers = spark.createDataFrame(rows, "supplier_id long, cooperation_start_date date, credit_score int, updated_at timestamp")
    assert {r["supplier_id"]: r["stability"] for r in rules.supplier_stability(suppliers).collect()} == {1: None, 2: 0.8, 3: None}


def test_lowest_active_offer_counts_even_above_list_price(spark):
    day = dt.date(2023, 5, 2)
    lines = spark.createDataFrame([(1, 7, day, 2, 10.0, 10.0), (2, 8, day, 1, 10.0, 10.0)],
                                  "detail_id long, product_id long, order_date date, quantity int, list_price double, paid_price double")
    offers = spark.createDataFrame([(5, 7, dt.datetime(2023, 5, 1), dt.datetime(2023, 5, 3), 12.0)],
                                   "promotion_id long, product_id long, start_time timestamp, end_time timestamp, promotion_price double")
    got = {r["detail_id"]: (r["promotion_id"], r["best_price"], r["discount"]) for r in rules.best_promotion(lines, offers).collect()}
    assert got == {1: (5, 12.0, -4.0), 2: (None, 10.0, 0.0)}
