"""Reference SQL (DuckDB dialect) for purchasing, customer history and order flow.

Written from the published rules as tests of the DataFrame code; conventions follow ``warehouse_sql``.
"""

from __future__ import annotations

from .analysis_sql import SALE, _parse
from .warehouse_sql import CATEGORY_TURNOVER, _date, _ts

_TRACKED = ("username", "email", "phone", "address", "region", "city", "user_level")


def _month(col: str) -> str:
    return f"CAST(date_trunc('month', {_date(col)}) AS DATE)"


DIM_USER_HISTORY = f"""WITH v AS (SELECT DISTINCT user_id, updated_at, {', '.join(_TRACKED)} FROM shop_users),
c AS (SELECT *, row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in _TRACKED)} AS changed
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY updated_at)),
k AS (SELECT *, row_number() OVER w AS version, lead(updated_at) OVER w AS next_at FROM c WHERE changed
      WINDOW w AS (PARTITION BY user_id ORDER BY updated_at))
SELECT user_id, version, {', '.join(_TRACKED)}, {_ts('updated_at')} AS valid_from, {_ts('next_at')} AS valid_to,
       next_at IS NULL AS is_current FROM k"""

DIM_DATE = f"""WITH s AS (SELECT min(year({_date('created_at')})) AS a, max(year({_date('created_at')})) AS z FROM shop_orders),
d AS (SELECT CAST(g.d AS DATE) AS dt FROM s, generate_series(make_timestamp(a, 1, 1, 0, 0, 0), make_timestamp(z, 12, 31, 0, 0, 0), INTERVAL 1 DAY) g(d))
SELECT strftime(dt, '%Y-%m-%d') AS date_id, year(dt) AS year, month(dt) AS month, day(dt) AS day, quarter(dt) AS quarter,
       week(dt) AS week_of_year, isodow(dt) AS day_of_week, upper(dayname(dt)) AS day_name, upper(monthname(dt)) AS month_name,
       CASE WHEN month(dt) IN (3, 4, 5) THEN 'spring' WHEN month(dt) IN (6, 7, 8) THEN 'summer'
            WHEN month(dt) IN (9, 10, 11) THEN 'autumn' ELSE 'winter' END AS season,
       isodow(dt) < 6 AS is_workday,
       dt BETWEEN DATE '2023-01-21' AND DATE '2023-01-27' OR strftime(dt, '%Y-%m-%d') IN
         ('2023-01-01', '2023-04-05', '2023-05-01', '2023-06-22', '2023-09-29', '2023-10-01') AS is_holiday,
       year(dt) || '-' || month(dt) AS year_month, year(dt) || '-Q' || quarter(dt) AS year_quarter, dt FROM d"""

LAND_CATEGORY_FEED = f"""SELECT category_id, category_name, parent_id, category_level AS level, sort_order, {_ts('created_at')} AS create_time,
       {_ts('updated_at')} AS update_time, TIMESTAMP '2024-01-01' AS etl_time, {_date('created_at')} AS dt FROM product_categories"""

EXPORT_TABLE_CSV = f"""SELECT * REPLACE ({_ts('created_at')} AS created_at, {_ts('updated_at')} AS updated_at) FROM order_details"""

OFFER_UPLIFT = f"""WITH s AS (SELECT d.product_id, o.created_at AS t, d.quantity AS q, d.total_price AS a
           FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id WHERE o.{SALE}),
p AS (SELECT f.offer_id, f.promotion_id, f.product_id, coalesce(sum(q) FILTER (WHERE t >= f.start_time), 0) AS oq,
             coalesce(sum(a) FILTER (WHERE t >= f.start_time), 0) AS oa, coalesce(sum(q) FILTER (WHERE t < f.start_time), 0) AS bq,
             coalesce(sum(a) FILTER (WHERE t < f.start_time), 0) AS ba
      FROM product_offers f LEFT JOIN s ON s.product_id = f.product_id AND s.t <= f.end_time
           AND s.t >= f.start_time - (f.end_time - f.start_time)
      WHERE f.end_time >= f.start_time GROUP BY ALL)
SELECT offer_id, promotion_id, product_id, CAST(oq AS BIGINT) AS offer_quantity, CAST(oa AS DECIMAL(22,2)) AS offer_sales,
       CAST(bq AS BIGINT) AS base_quantity, CAST(ba AS DECIMAL(22,2)) AS base_sales,
       CASE WHEN bq <> 0 THEN (oq - bq)::DOUBLE / bq::DOUBLE END AS uplift FROM p"""

ORDER_COMPLETION_MONTHLY = f"""WITH p AS (SELECT order_id, min(payment_time) AS paid_at FROM payments WHERE status = 'success' GROUP BY 1),
o AS (SELECT o.*, {_month('o.created_at')} AS month, epoch_us(p.paid_at) - epoch_us(o.created_at) AS us,
             o.order_id IN (SELECT order_id FROM refunds WHERE status = 'completed') AS refunded
      FROM shop_orders o LEFT JOIN p ON o.order_id = p.order_id)
SELECT month, region, count(*) AS order_count, count(*) FILTER (WHERE order_status = 0) AS unpaid_count,
       count(*) FILTER (WHERE order_status = 1) AS paid_count, count(*) FILTER (WHERE order_status = 2) AS shipped_count,
       count(*) FILTER (WHERE order_status = 3) AS completed_count, count(*) FILTER (WHERE order_status = 4) AS cancelled_count,
       count(*) FILTER (WHERE order_status = 3)::DOUBLE / count(*) AS completion_rate,
       count(*) FILTER (WHERE order_status = 4)::DOUBLE / count(*) AS cancel_rate,
       count(*) FILTER (WHERE refunded)::DOUBLE / count(*) AS refund_rate, avg(us / 60000000.0::DOUBLE) AS avg_payment_minutes,
       avg(delivery_days) AS avg_delivery_days
FROM o GROUP BY month, region"""

ORDER_PAYMENT_RECONCILIATION = """WITH ids AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM payments UNION SELECT order_id FROM refunds),
p AS (SELECT order_id, count(*) AS n, sum(payment_amount) AS a FROM payments WHERE status = 'success' GROUP BY 1),
r AS (SELECT order_id, sum(refund_amount) AS a FROM refunds WHERE status = 'completed' GROUP BY 1),
j AS (SELECT i.order_id, o.order_id IS NOT NULL AS known, o.order_status, o.actual_amount, coalesce(p.n, 0) AS payment_count,
             CAST(coalesce(p.a, 0) AS DECIMAL(22,2)) AS paid_amount, CAST(coalesce(r.a, 0) AS DECIMAL(22,2)) AS refund_amount
      FROM ids i LEFT JOIN shop_orders o ON i.order_id = o.order_id LEFT JOIN p ON i.order_id = p.order_id LEFT JOIN r ON i.order_id = r.order_id)
SELECT order_id, order_status, actual_amount, payment_count, paid_amount, refund_amount,
       CASE WHEN NOT known THEN 'no_order' WHEN order_status IN (1, 2, 3) AND payment_count = 0 THEN 'not_paid'
            WHEN payment_count > 1 THEN 'paid_twice' WHEN refund_amount > paid_amount THEN 'refund_too_high'
            WHEN order_status = 4 AND refund_amount < paid_amount THEN 'refund_due'
            WHEN payment_count > 0 AND paid_amount <> actual_amount THEN 'amount_differs' ELSE 'ok' END AS finding FROM j"""

PRODUCTS_BOUGHT_TOGETHER = f"""WITH b AS (SELECT DISTINCT d.order_id, d.product_id FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id WHERE o.{SALE}),
t AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM b), s AS (SELECT product_id, count(*)::DOUBLE AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.n AS pair_count, p.n / t.n AS support, p.n / a.n AS confidence_ab, p.n / c.n AS confidence_ba,
       (p.n / a.n) / (c.n / t.n) AS lift FROM p JOIN s a ON a.product_id = product_a JOIN s c ON c.product_id = product_b, t"""

PURCHASE_RECEIPT_MATCH = f"""WITH e AS (
  SELECT i.product_id, o.actual_delivery_date AS dt, i.received_quantity AS p, NULL AS b FROM purchase_order_items i
  JOIN purchase_orders o ON i.purchase_order_id = o.purchase_order_id WHERE i.received_quantity > 0 AND o.actual_delivery_date IS NOT NULL
  UNION ALL SELECT product_id, {_date('created_at')}, NULL, change_quantity FROM inventory_logs WHERE change_type = 1),
g AS (SELECT product_id, dt, count(p) AS np, count(b) AS nb, CAST(coalesce(sum(p), 0) AS BIGINT) AS p, CAST(coalesce(sum(b), 0) AS BIGINT) AS b FROM e GROUP BY 1, 2)
SELECT product_id, dt, p AS purchased_quantity, b AS booked_quantity, b - p AS difference,
       CASE WHEN nb = 0 THEN 'not_booked' WHEN np = 0 THEN 'no_purchase' WHEN b < p THEN 'short' WHEN b > p THEN 'surplus' ELSE 'matched' END AS result FROM g"""

PURCHASE_WAREHOUSE_RUN = """WITH o AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month, status = 'canceled' AS gone FROM purchase_orders),
a AS (SELECT supplier_id, month, count(*) FILTER (WHERE NOT gone) AS order_count, count(*) FILTER (WHERE gone) AS canceled_count,
             avg((actual_delivery_date <= expected_delivery_date)::INT) FILTER (WHERE NOT gone) AS on_time FROM o GROUP BY 1, 2),
l AS (SELECT o.supplier_id, o.month, count(*) AS n, count(DISTINCT i.product_id) AS p, sum(i.quantity) AS q, coalesce(sum(i.received_quantity), 0) AS r,
             sum(i.total_price) AS amount FROM purchase_order_items i JOIN o ON i.purchase_order_id = o.purchase_order_id
      WHERE NOT o.gone AND i.status <> 'canceled' GROUP BY 1, 2)
SELECT a.supplier_id, a.month, order_count, canceled_count, coalesce(n, 0) AS line_count, coalesce(p, 0) AS product_count,
       CAST(coalesce(q, 0) AS BIGINT) AS ordered_quantity, CAST(coalesce(r, 0) AS BIGINT) AS received_quantity,
       CAST(coalesce(amount, 0) AS DECIMAL(24,2)) AS amount, CASE WHEN q > 0 THEN r::DOUBLE / q::DOUBLE ELSE 0.0 END AS fill_rate,
       coalesce(on_time, 0.0) AS on_time_rate FROM a LEFT JOIN l ON a.supplier_id = l.supplier_id AND a.month = l.month"""

REFERRER_SALES = f"""WITH e AS (SELECT DISTINCT user_id, behavior_id, referrer_type, {_parse()} AS t FROM user_behavior
           WHERE user_id IS NOT NULL AND referrer_type IS NOT NULL AND {_parse()} IS NOT NULL),
c AS (SELECT o.order_id, any_value(o.user_id) AS user_id, any_value({_month('o.created_at')}) AS month, any_value(o.actual_amount) AS a,
             arg_max(e.referrer_type, (e.t, e.behavior_id)) AS referrer_type
      FROM shop_orders o LEFT JOIN e ON e.user_id = o.user_id AND e.t <= {_ts('o.created_at')} WHERE o.{SALE} GROUP BY o.order_id),
g AS (SELECT month, referrer_type, count(*) AS order_count, count(DISTINCT user_id) AS buyer_count, CAST(sum(a) AS DECIMAL(22,2)) AS sales FROM c GROUP BY 1, 2)
SELECT *, CASE WHEN sum(sales) OVER (PARTITION BY month) > 0 THEN sales::DOUBLE / (sum(sales) OVER (PARTITION BY month))::DOUBLE ELSE 0.0 END AS share FROM g"""

REPLENISHMENT_PLAN = """WITH s AS (SELECT product_id, sum(CASE WHEN change_type IN (1, 3) THEN change_quantity WHEN change_type IN (2, 4) THEN -change_quantity END) AS n
           FROM inventory_logs GROUP BY 1),
w AS (SELECT i.product_id, sum(greatest(i.quantity - coalesce(i.received_quantity, 0), 0)) AS n FROM purchase_order_items i
      JOIN purchase_orders o ON i.purchase_order_id = o.purchase_order_id
      WHERE i.status = 'pending' AND o.status IN ('pending', 'approved', 'shipped') GROUP BY 1),
p AS (SELECT p.*, CAST(coalesce(s.n, 0) AS BIGINT) AS have, CAST(coalesce(w.n, 0) AS BIGINT) AS coming, CAST(round(0.6 * price, 2) AS DECIMAL(12,2)) AS unit_cost
      FROM products p LEFT JOIN s ON p.product_id = s.product_id LEFT JOIN w ON p.product_id = w.product_id)
SELECT product_id, supplier_id, have AS stock, coming AS on_order, have + coming AS available, reorder_point, max_stock,
       max_stock - have - coming AS suggested_quantity, unit_cost, CAST((max_stock - have - coming) * unit_cost AS DECIMAL(24,2)) AS estimated_cost
FROM p WHERE have + coming <= reorder_point AND have + coming < max_stock"""

SALES_FILTER_CUBE = f"""WITH l AS (SELECT {_month('o.created_at')} AS month, p.category_id, o.region, o.order_source AS channel, d.total_price, d.quantity, o.order_id, o.user_id
           FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id LEFT JOIN products p ON d.product_id = p.product_id WHERE o.{SALE})
SELECT month, grouping(category_id) = 0 AS by_category, grouping(region) = 0 AS by_region, grouping(channel) = 0 AS by_channel, category_id, region, channel,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS buyer_count FROM l GROUP BY month, CUBE (category_id, region, channel)"""

USER_RETENTION = f"""WITH u AS (SELECT user_id, {_month('register_time')} AS c FROM
           (SELECT * FROM shop_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1) WHERE register_time IS NOT NULL),
n AS (SELECT c, count(*) AS size FROM u GROUP BY 1),
a AS (SELECT DISTINCT u.c, u.user_id, CAST(date_diff('month', u.c, {_month('l.login_time')}) AS INTEGER) AS k FROM user_login_logs l JOIN u ON l.user_id = u.user_id
      WHERE lower(trim(l.login_status)) = 'success' AND l.login_time IS NOT NULL)
SELECT a.c AS cohort_month, a.k AS months_since, n.size AS cohort_size, count(*) AS active_users, count(*)::DOUBLE / n.size AS retention_rate
FROM a JOIN n ON a.c = n.c WHERE a.k >= 0 GROUP BY 1, 2, 3"""

INCREMENTAL_ORDER_LOAD = f"""WITH l AS (SELECT order_id, count(*) AS n, sum(quantity) AS q FROM order_details GROUP BY 1),
o AS (SELECT o.*, {_date('o.created_at')} AS dt, coalesce({_ts('o.updated_at')}, {_ts('o.created_at')}) >= TIMESTAMP '2023-12-01' AS changed,
             coalesce(l.n, 0) AS n, coalesce(l.q, 0) AS q FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id)
SELECT dt, count(*) FILTER (WHERE changed) AS merged_count, count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(sum(actual_amount) AS DECIMAL(22,2)) AS actual_amount, CAST(sum(n) AS BIGINT) AS line_count, CAST(sum(q) AS BIGINT) AS quantity
FROM o GROUP BY dt HAVING bool_or(changed)"""

LIVE_STOCK_ALERTS = f"""SELECT p.product_id, CAST(sum(CASE WHEN change_type IN (1, 3) THEN change_quantity ELSE -change_quantity END) AS BIGINT) AS stock,
       p.safety_stock, count(*) AS movement_count, {_ts('max(l.created_at)')} AS last_movement_at
FROM inventory_logs l JOIN products p ON l.product_id = p.product_id WHERE change_type IN (1, 2, 3, 4)
GROUP BY p.product_id, p.safety_stock HAVING sum(CASE WHEN change_type IN (1, 3) THEN change_quantity ELSE -change_quantity END) <= p.safety_stock"""

BEST_OFFER_PRICE = f"""WITH l AS (SELECT d.*, {_date('o.created_at')} AS order_date FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id),
b AS (SELECT l.detail_id, min((f.promotion_price, coalesce(f.promotion_id, -1))) AS b FROM l JOIN product_offers f ON f.product_id = l.product_id
      AND f.end_time >= f.start_time AND l.order_date BETWEEN {_date('f.start_time')} AND {_date('f.end_time')} GROUP BY 1)
SELECT l.detail_id, l.product_id, l.order_date, l.quantity, l.original_price AS list_price, nullif(b.b[2], -1) AS promotion_id,
       coalesce(b.b[1], l.original_price) AS best_price, (l.original_price - coalesce(b.b[1], l.original_price)) * l.quantity AS discount
FROM l LEFT JOIN b ON l.detail_id = b.detail_id"""

_MONTH_ENDS = [f"2023-{m:02d}-{d}" for m, d in enumerate((31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31), 1)]

STOCK_TURNOVER_CATEGORY_REPORT = "WITH r AS (\n" + "\nUNION ALL ".join(
    f"SELECT * FROM ({CATEGORY_TURNOVER.replace('2023-12-31', day)})" for day in _MONTH_ENDS) + """),
p AS (SELECT *, lag(avg_turnover_rate) OVER w AS prev, row_number() OVER w AS n FROM r WINDOW w AS (PARTITION BY category_id ORDER BY dt))
SELECT p.category_id, p.dt, c.category_name, product_count, avg_turnover_days, avg_turnover_rate, avg_efficiency_score, low_stock_count,
       overstock_count, prev AS prev_turnover_rate, CASE WHEN n = 1 THEN 0.0 WHEN prev <> 0 THEN (avg_turnover_rate - prev) / prev END AS mom_rate
FROM p LEFT JOIN product_categories c ON p.category_id = c.category_id"""

ABANDONED_CARTS = f"""WITH c AS (SELECT DISTINCT behavior_id, user_id, item_id, {_parse()} AS t FROM user_behavior WHERE behavior_type = 'cart'),
g AS (SELECT user_id, item_id AS product_id, count(*) AS cart_count, max(t) AS last_cart_time FROM c
      WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2),
b AS (SELECT o.user_id, d.product_id, {_ts('o.created_at')} AS t FROM shop_orders o JOIN order_details d ON o.order_id = d.order_id WHERE o.order_status <> 4)
SELECT g.*, EXISTS (SELECT 1 FROM b WHERE b.user_id = g.user_id AND b.product_id = g.product_id AND b.t < g.last_cart_time) AS bought_before,
       p.product_name, p.price FROM g LEFT JOIN products p ON g.product_id = p.product_id
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.user_id = g.user_id AND b.product_id = g.product_id AND b.t >= g.last_cart_time)"""

QUERIES = {
    "abandoned_carts": ABANDONED_CARTS,
    "dim_user_history": DIM_USER_HISTORY, "dim_date": DIM_DATE, "land_category_feed": LAND_CATEGORY_FEED,
    "export_table_csv": EXPORT_TABLE_CSV, "offer_uplift": OFFER_UPLIFT, "order_completion_monthly": ORDER_COMPLETION_MONTHLY,
    "order_payment_reconciliation": ORDER_PAYMENT_RECONCILIATION, "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "purchase_receipt_match": PURCHASE_RECEIPT_MATCH, "purchase_warehouse_run": PURCHASE_WAREHOUSE_RUN,
    "referrer_sales": REFERRER_SALES, "replenishment_plan": REPLENISHMENT_PLAN, "sales_filter_cube": SALES_FILTER_CUBE,
    "user_retention": USER_RETENTION, "incremental_order_load": INCREMENTAL_ORDER_LOAD, "live_stock_alerts": LIVE_STOCK_ALERTS,
    "best_offer_price": BEST_OFFER_PRICE, "stock_turnover_category_report": STOCK_TURNOVER_CATEGORY_REPORT,
}
