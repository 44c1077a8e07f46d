"""Reference SQL (DuckDB dialect) for the jobs that build written layers and for stock ageing; conventions follow ``warehouse_sql``."""

from __future__ import annotations

from .warehouse_sql import _date, _ts

_SINCE = "TIMESTAMP '2023-12-01 00:00:00'"

RESTATE_DAILY_SALES = f"""WITH l AS (
  SELECT d.product_id, p.category_id, {_date('o.created_at')} AS dt, d.quantity, d.total_price,
         {_ts('coalesce(o.updated_at, o.created_at)')} >= {_SINCE} AS new
  FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id LEFT JOIN products p ON d.product_id = p.product_id WHERE o.order_status = 3),
k AS (SELECT 'product_day' AS layer, dt AS period, product_id AS id, quantity, total_price, new FROM l
      UNION ALL SELECT 'category_month', CAST(date_trunc('month', dt) AS DATE), category_id, quantity, total_price, new FROM l)
SELECT layer, period, id, count(*) FILTER (NOT new) AS old_line_count, count(*) AS new_line_count,
       coalesce(sum(quantity) FILTER (NOT new), 0)::BIGINT AS old_quantity, sum(quantity)::BIGINT AS new_quantity,
       coalesce(sum(total_price) FILTER (NOT new), 0)::DECIMAL(22,2) AS old_sales, sum(total_price)::DECIMAL(22,2) AS new_sales
FROM k GROUP BY ALL HAVING bool_or(new)"""

PAYMENT_WAREHOUSE_RUN = f"""WITH p AS (SELECT * FROM payments WHERE order_id IN (SELECT order_id FROM shop_orders)),
r AS (SELECT * FROM refunds WHERE order_id IN (SELECT order_id FROM shop_orders)),
e AS (SELECT {_date('create_time')} AS dt, payment_method, 1 AS a, (status = 'success')::INT AS s,
             CASE WHEN status = 'success' THEN payment_amount ELSE 0 END AS paid, 0 AS n, 0::DECIMAL(12,2) AS back FROM p
      UNION ALL
      SELECT {_date('r.refund_time')}, p.payment_method, 0, 0, 0, 1, r.refund_amount FROM r LEFT JOIN p ON r.payment_id = p.payment_id
      WHERE r.status = 'completed' AND r.refund_time IS NOT NULL),
g AS (SELECT dt, payment_method, sum(a)::BIGINT AS attempt_count, sum(s)::BIGINT AS success_count, sum(paid)::DECIMAL(22,2) AS paid_amount,
             sum(n)::BIGINT AS refund_count, sum(back)::DECIMAL(22,2) AS refund_amount FROM e GROUP BY ALL)
SELECT dt, payment_method, attempt_count, success_count, CASE WHEN attempt_count > 0 THEN success_count / attempt_count ELSE 0 END AS success_rate,
       paid_amount, refund_count, refund_amount, paid_amount - refund_amount AS net_amount FROM g"""

# one row for each unit on hand: units are numbered from the one received last
STOCK_AGEING = f"""WITH m AS (SELECT product_id, change_type, change_quantity AS q, {_date('created_at')} AS d FROM inventory_logs
           WHERE {_date('created_at')} <= DATE '2023-12-31' AND change_quantity > 0 AND change_type IN (1, 2, 3, 4)),
s AS (SELECT product_id, sum(CASE WHEN change_type IN (1, 3) THEN q ELSE -q END) AS stock FROM m GROUP BY 1),
u AS (SELECT product_id, d, row_number() OVER (PARTITION BY product_id ORDER BY d DESC) AS n FROM (
        SELECT product_id, d, unnest(range(q)) FROM m WHERE change_type IN (1, 3))),
k AS (SELECT u.product_id, stock, DATE '2023-12-31' - d AS age FROM u JOIN s ON u.product_id = s.product_id WHERE n <= stock)
SELECT product_id, max(stock)::BIGINT AS stock, count(*) FILTER (age <= 30) AS units_30, count(*) FILTER (age BETWEEN 31 AND 60) AS units_60,
       count(*) FILTER (age BETWEEN 61 AND 90) AS units_90, count(*) FILTER (age > 90) AS units_older, avg(age) AS avg_age_days,
       max(age)::INT AS oldest_days FROM k GROUP BY 1"""

QUERIES = {"stock_ageing": STOCK_AGEING, "restate_daily_sales": RESTATE_DAILY_SALES, "payment_warehouse_run": PAYMENT_WAREHOUSE_RUN}
