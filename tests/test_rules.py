"""Hand-computed cases for thresholds, NULL rules and the distributed helpers.

All inputs are small rows built here, including odd ones (NULLs, ties, a cycle).
"""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storeledger.functions import metrics, scale
from storeledger.operators import analysis, clickstream, dimensions, facts, marts, rules, summaries

D = Decimal


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_promotion_discount(spark):
    lines = spark.createDataFrame(
        [(1, 10, 1, 3, D("8.00"), D("10.00"), D("24.00"), True), (2, 10, 1, 3, D("8.00"), D("10.00"), D("24.00"), False),
         (3, 10, 1, 3, D("8.00"), D("10.00"), D("24.00"), None)],
        "detail_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2), "
        "original_price decimal(12,2), total_price decimal(12,2), is_promotion_price boolean")
    got = {r.detail_id: r.d for r in lines.select("detail_id", facts.promotion_discount_expr().alias("d")).collect()}
    assert got == {1: D("6.00"), 2: D("0.00"), 3: D("0.00")}


def test_price_change_rates(spark):
    hist = spark.createDataFrame(
        [(i + 1, 7, D(str(p)), D(str(p)), ts(f"2023-01-0{i + 1} 10:00:00")) for i, p in enumerate([10, 12, 0, 5])],
        "history_id long, product_id long, old_price decimal(12,2), new_price decimal(12,2), created_at timestamp")
    products = spark.createDataFrame([(7, "p", ts("2021-01-01 00:00:00"))], "product_id long, product_name string, updated_at timestamp")
    rows = facts.fact_price_change(hist, products).orderBy("history_id").collect()
    assert [r.price_change_rate for r in rows] == [0.0, 0.2, -1.0, None]
    assert [r.change_direction for r in rows] == ["flat", "up", "down", "flat"]


def test_stock_movement_balances_split_by_day(spark):
    logs = spark.createDataFrame(
        [(1, 5, 1, 100, 0, 100, ts("2023-01-01 08:00:00")), (2, 5, 2, 30, 100, 70, ts("2023-01-02 08:00:00")),
         (3, 5, 4, 5, 70, 65, ts("2023-01-02 09:00:00")), (4, 5, None, 1, 65, 66, ts("2023-01-03 09:00:00"))],
        "log_id long, product_id long, change_type int, change_quantity int, before_quantity int, after_quantity int, "
        "created_at timestamp").withColumn("related_order_id", F.lit(None).cast("long"))
    products = spark.createDataFrame([(5, "p", 1, ts("2021-01-01 00:00:00"))],
                                     "product_id long, product_name string, category_id long, updated_at timestamp")
    rows = facts.fact_stock_movement(logs, products).orderBy("log_id").collect()
    assert [r.signed_quantity for r in rows] == [100, -30, 5, 1]
    assert [r.before_quantity for r in rows] == [0, 100, 70, 65]
    assert [r.after_quantity for r in rows] == [100, 70, 75, 66]
    rows = facts.fact_stock_movement(logs, products, outbound=(2, 4)).orderBy("log_id").collect()
    assert rows[2].after_quantity == 65


def test_segmented_previous_matches_plain_lag(spark):
    rng = np.random.default_rng(3)
    data = [(int(k), int(t), int(rng.integers(0, 100))) for t, k in enumerate(rng.integers(0, 3, 300))]
    df = spark.createDataFrame(data, "k long, t long, v long").withColumn("seg", (F.col("t") / 37).cast("int"))
    want = df.select("t", F.lag("v").over(Window.partitionBy("k").orderBy("t")).alias("prev"))
    want_run = df.select("t", F.sum("v").over(Window.partitionBy("k").orderBy("t")
                                              .rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    for rows in (scale.BLOCK_ROWS, 4):  # with and without busy segments
        got = scale.segmented_previous(df, "k", "seg", ["t"], "v", "prev", rows).select("t", "prev")
        assert sorted(got.collect()) == sorted(want.collect())
        run = scale.segmented_running_sum(df, "k", "seg", ["t"], "v", "run", rows).select("t", "run")
        assert sorted(run.collect()) == sorted(want_run.collect())


def test_ranks_of_split_groups_match_a_plain_sort(spark):
    rng = np.random.default_rng(5)
    rows = [(int(rng.integers(0, 3)), i, None if i % 17 == 0 else float(rng.integers(0, 9))) for i in range(300)]
    df = spark.createDataFrame(rows, "day int, id long, score double")
    place = Window.partitionBy("day").orderBy(F.col("score").desc_nulls_last(), "id")
    want = sorted(df.select("id", F.row_number().over(place).alias("n")).collect())
    for size in (scale.BLOCK_ROWS, 7):
        assert sorted(scale.rank_in_groups(df, "score", ["day"], "id", "n", size).select("id", "n").collect()) == want
    blocks = scale.split_busy_groups(df, ["day"], F.struct("id"), ["id"], rows=7).groupBy("day", "__block").count()
    assert blocks.count() > 20


def test_value_as_of_on_a_busy_day(spark):
    rng = np.random.default_rng(9)
    second = lambda: ts("2023-01-01 00:00:00") + dt.timedelta(seconds=int(rng.integers(0, 3 * 86_400 // 50)) * 50)
    log = [(i, int(rng.integers(0, 2)), second(), i * 10) for i in range(150)]
    probes = [(i, None if i % 40 == 0 else int(rng.integers(0, 3)), second()) for i in range(150)]
    log_df = spark.createDataFrame(log, "log_id long, k long, at timestamp, price int")
    probe_df = spark.createDataFrame(probes, "id long, k long, asked timestamp")
    want = {i: max([(at, n, price) for n, own, at, price in log if own == k and at <= asked], default=(0, 0, None))[2] for i, k, asked in probes}
    for size in (scale.BLOCK_ROWS, 5):
        got = rules.value_as_of(probe_df, log_df, "k", "id", "asked", "at", "log_id", ["price"], size)
        assert got.columns == ["id", "k", "asked", "__asof"]
        assert {r.id: r["__asof"] and r["__asof"].price for r in got.collect()} == want


def test_campaigns_that_overlap(spark):
    day = lambda text: ts(f"2023-05-{text}:00")
    windows = [(5, day("01 10:00"), day("03 10:00")), (3, day("02 12:00"), day("02 12:00")), (4, day("02 06:00"), day("02 18:00")),
               (1, day("03 10:00"), day("03 09:00")), (9, day("01 00:00"), day("05 00:00"))]
    promotions = spark.createDataFrame(windows, "promotion_id long, start_time timestamp, end_time timestamp")
    times = ["01 09:59", "01 10:00", "02 05:59", "02 06:00", "02 12:00", "02 12:01", "02 18:00", "02 18:01", "03 10:00", "03 10:01", "05 00:00", "05 00:01"]
    orders = spark.createDataFrame([(i, day(t), "normal", None) for i, t in enumerate(times)], "order_id long, created_at timestamp, order_source string, promotion_id long")
    got = {r.order_id: r.promotion_id for r in rules.tag_campaigns(orders, promotions).collect()}
    assert [got[i] for i in range(len(times))] == [9, 5, 5, 4, 3, 4, 4, 5, 5, 9, 9, None]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    a = rng.integers(0, 50, 101).astype(float)
    b = rng.normal(size=37)
    rows = [(float(x), float(b[i]) if i < len(b) else None) for i, x in enumerate(a)]
    df = spark.createDataFrame(rows, "a double, b double")
    cuts = {(r.measure, r.p): r.cut for r in scale.exact_quantiles(df, ["a", "b"], [0.2, 0.4, 0.6, 0.8], 5).collect()}
    for p in (0.2, 0.4, 0.6, 0.8):
        assert cuts[("a", p)] == pytest.approx(np.percentile(a, p * 100))
        assert cuts[("b", p)] == pytest.approx(np.percentile(b, p * 100))


def test_global_running_sum_matches_cumsum(spark):
    rng = np.random.default_rng(11)
    vals = [(i, int(v)) for i, v in enumerate(rng.integers(0, 5, 200))]
    df = spark.createDataFrame(vals, "id long, v long")
    got = scale.global_running_sum(df, [F.col("v").desc(), F.col("id").asc()], ["v", "id"], "v", "run", 6)
    got = {r.id: r.run for r in got.collect()}
    order = sorted(vals, key=lambda x: (-x[1], x[0]))
    total = 0
    for i, v in order:
        total += v
        assert got[i] == total


def test_row_growth(spark):
    df = spark.createDataFrame([(1, dt.date(2023, 1, d), float(v)) for d, v in [(1, 100), (2, 0), (3, 50)]],
                               "k long, dt date, v double")
    rows = metrics.row_growth(df, ["k"], "v").orderBy("dt").collect()
    assert [r.mom_rate for r in rows] == [0.0, -1.0, None]


def test_user_spend_trend_calendar_growth(spark):
    ud = spark.createDataFrame([(1, dt.date(2023, m, 5), D(str(v))) for m, v in [(1, 100), (2, 150), (4, 300)]],
                               "user_id long, dt date, total_amount decimal(22,2)")
    users = spark.createDataFrame([(1, "regular")], "user_id long, user_level string")
    rows = marts.user_spend_trend(ud, users).orderBy("month").collect()
    assert [r.mom_rate for r in rows] == [0.0, 0.5, 0.0]


def test_hot_product_scores(spark):
    base = spark.createDataFrame(
        [(dt.date(2023, 1, 1), 1, 1, 10, D("100"), 5.0), (dt.date(2023, 1, 1), 2, 1, 20, D("300"), 3.0),
         (dt.date(2023, 1, 1), 3, 1, 30, D("200"), 4.0), (dt.date(2023, 1, 2), 4, 1, 5, D("50"), 4.0)],
        "dt date, product_id long, category_id long, total_quantity long, total_amount decimal(22,2), avg_rating double")
    rows = {r.product_id: r for r in marts.hot_product_rank(base).collect()}
    assert [rows[i].popularity_score for i in (1, 2, 3)] == [0.3, 0.5, 0.7]
    assert [rows[i].rank_num for i in (1, 2, 3)] == [3, 2, 1]
    assert rows[4].popularity_score is None and rows[4].rank_num == 1


def test_inventory_health_checks(spark):
    bal = spark.createDataFrame([(i, dt.date(2023, 1, 31), s, 0, 10, 100) for i, s in enumerate([5, 95, 100, 300])],
                                "product_id long, dt date, closing_stock long, day_change long, safety_stock int, max_stock int")
    sales = spark.createDataFrame([(i, dt.date(2023, 1, 31), 1) for i in range(4)], "product_id long, dt date, total_quantity long")
    rows = {r.product_id: r for r in marts.inventory_health_daily(bal, sales).collect()}
    assert [(rows[i].stock_status, rows[i].stock_health_score) for i in range(4)] == [
        ("stockout_risk", 70.0), ("slow", 68.0), ("overstock", 68.0), ("overstock", -12.0)]


def test_turnover_summary_health_ladder(spark):
    st = [-1, 0, 10, 15, 100, 150, 151]
    mv = spark.createDataFrame([(i, dt.date(2023, 1, 1), s, 1) for i, s in enumerate(st)],
                               "product_id long, dt date, signed_quantity int, change_type int")
    lines = spark.createDataFrame([(i, dt.date(2023, 1, 1), 3, 1) for i in range(len(st))],
                                  "product_id long, dt date, order_status int, quantity int")
    dp = spark.createDataFrame([(i, 1, 10, 15, 100) for i in range(len(st))],
                               "product_id long, category_id long, safety_stock int, reorder_point int, max_stock int")
    rows = {r.product_id: r.stock_health_score for r in summaries.inventory_turnover_summary(mv, lines, dp).collect()}
    assert [rows[i] for i in range(len(st))] == [40.0, 0.0, 40.0, 60.0, 100.0, 70.0, 40.0]


def test_sessions_split_at_window_boundary_and_transitions(spark):
    ev = spark.createDataFrame(
        [(1, 9, "s", "view", "2023-05-01 10:29:00"), (2, 9, "s", "click", "2023-05-01 10:31:00"),
         (3, 9, "s", "order", "2023-05-01 10:40:00"), (3, 9, "s", "order", "2023-05-01 10:40:00"),
         (4, None, "s", "view", "2023-05-01 10:41:00"), (5, 9, "s", "View", "2023-05-01 10:42:00")],
        "behavior_id long, user_id long, session_id string, behavior_type string, behavior_time string")
    clean = clickstream.clean_events(ev)
    assert clean.count() == 3
    sessions = clickstream.session_activity(clean).orderBy("window_start").collect()
    assert [s.behaviors for s in sessions] == [["view"], ["click", "order"]]
    pairs = {(r.behavior_type, r.next_behavior): r["count"] for r in clickstream.behavior_transitions(clean).collect()}
    assert pairs == {("view", "click"): 1, ("click", "order"): 1, ("order", None): 1}


def test_flatten_tree_with_cycle_and_orphan(spark):
    nodes = spark.createDataFrame(
        [(1, "A", None, "winter"), (2, "B", 1, None), (3, "C", 2, None), (4, "X", 99, "summer"),
         (5, "P", 6, None), (6, "Q", 5, None)],
        "category_id long, category_name string, parent_id long, season_type string")
    rows = {r.category_id: r for r in dimensions.flatten_hierarchy(nodes).collect()}
    assert (rows[3].root_id, rows[3].depth, rows[3].path, rows[3].root_season) == (1, 3, "A > B > C", "winter")
    assert rows[3].is_leaf and not rows[1].is_leaf
    assert (rows[4].root_id, rows[4].depth) == (4, 1)
    assert rows[5].root_id is None and rows[6].path is None


def test_price_as_of_matches_brute_force(spark):
    log = [(1, 1, D("10.00"), ts("2023-01-01 10:00:00")), (2, 1, D("12.00"), ts("2023-01-03 10:00:00")),
           (3, 1, D("11.00"), ts("2023-01-03 10:00:00")), (4, 2, D("5.00"), ts("2023-01-02 00:00:00"))]
    probes = [(10, 1, ts("2022-12-31 10:00:00")), (11, 1, ts("2023-01-01 10:00:00")), (12, 1, ts("2023-01-02 23:00:00")),
              (13, 1, ts("2023-01-03 10:00:00")), (14, 2, ts("2023-02-01 00:00:00")), (15, 3, ts("2023-02-01 00:00:00"))]
    hist = spark.createDataFrame(log, "history_id long, product_id long, new_price decimal(12,2), created_at timestamp")
    lines = spark.createDataFrame([(d, p, t, D("20.00")) for d, p, t in probes],
                                  "detail_id long, product_id long, created_at timestamp, original_price decimal(12,2)")
    got = {r.detail_id: r.logged_price for r in rules.price_as_of_order(lines, hist).collect()}
    for d, p, t in probes:
        cands = [(c, h, v) for h, pp, v, c in log if pp == p and c <= t]
        assert got[d] == (max(cands)[2] if cands else None)


def test_rfm_bands(spark):
    rfm = spark.createDataFrame([(1, "north", 7, 1, D("500.00"), "general")],
                                "user_id long, region string, recency_days int, frequency long, monetary decimal(22,2), segment string")
    rows = analysis.rfm_distributions(rfm).where("customer_count > 0").collect()
    got = {(r.breakdown, r.label1) for r in rows}
    assert ("recency", "<=7") in got and ("monetary", "<1000") in got and ("frequency", "1") in got
    assert analysis.rfm_distributions(rfm).where("breakdown = 'monetary'").count() == 6


def test_best_offer_price(spark):
    offers = spark.createDataFrame(
        [(1, 7, ts("2023-01-01 00:00:00"), ts("2023-01-31 00:00:00"), D("8.00")),
         (2, 7, ts("2023-01-15 00:00:00"), ts("2023-02-10 00:00:00"), D("7.00"))],
        "promotion_id long, product_id long, start_time timestamp, end_time timestamp, promotion_price decimal(12,2)")
    lines = spark.createDataFrame([(1, 7, dt.date(2023, 2, 10), 2, D("10.00"), D("10.00")),
                                   (2, 7, dt.date(2023, 3, 1), 1, D("10.00"), D("10.00"))],
                                  "detail_id long, product_id long, order_date date, quantity int, list_price decimal(12,2), paid_price decimal(12,2)")
    got = {r.detail_id: (r.best_price, r.discount) for r in rules.best_promotion(lines, offers).collect()}
    assert got == {1: (D("7.00"), D("6.00")), 2: (D("10.00"), D("0.00"))}
