"""Reference SQL (DuckDB dialect) for sales, stock and trade analyses.

Written from the published rules as tests of the DataFrame code; conventions follow ``warehouse_sql``.
"""

from __future__ import annotations

from .analysis_sql import CLEAN_CTE, SALE, _parse
from .warehouse_sql import BALANCE_CTE, DIM_PRODUCT_CTE, DIM_USER_CTE, PURCHASE_LINES_CTE, _date, _round, _ts, _with

_MONTH_30 = "BETWEEN DATE '2023-12-02' AND DATE '2023-12-31'"


def _share(a: str, b: str) -> str:
    return f"CASE WHEN {b} > 0 THEN coalesce({a}, 0)::DOUBLE / ({b})::DOUBLE ELSE 0.0 END"


def _change(v: str, p: str) -> str:
    return f"CASE WHEN {p} <> 0 THEN (({v})::DOUBLE - ({p})::DOUBLE) / ({p})::DOUBLE END"


def _places(source: str, measures: str) -> str:
    return (f"SELECT CASE WHEN grouping(city) = 0 THEN 'city' ELSE 'region' END AS level, region, city, {measures} "
            f"FROM {source} GROUP BY GROUPING SETS ((region, city), (region))")


_SAME_PLACE = "x.level = c.level AND x.region IS NOT DISTINCT FROM c.region AND x.city IS NOT DISTINCT FROM c.city"

REGION_SALES = _with(DIM_USER_CTE) + f""", o AS (SELECT *, {_date('created_at')} AS d FROM shop_orders WHERE {SALE}),
o3 AS (SELECT * FROM o WHERE year(d) = 2023), o2 AS (SELECT * FROM o WHERE year(d) = 2022),
c AS ({_places('o3', 'sum(actual_amount) AS sales, count(*) AS order_count, count(DISTINCT user_id) AS buyer_count')}),
p AS ({_places('o2', 'sum(actual_amount) AS s')}), u AS ({_places('dim_user', 'count(*) AS n')}),
k AS (SELECT region, count(*) AS n FROM c WHERE level = 'city' GROUP BY region)
SELECT c.level, c.region, c.city, CAST(c.sales AS DECIMAL(22,2)) AS sales, c.order_count, c.buyer_count,
       {_share('c.sales', 'c.order_count')} AS avg_order_value, {_round(_change('c.sales', 'p.s'), 4)} AS yoy_growth,
       {_round(_share('c.buyer_count', 'u.n'), 4)} AS penetration, CASE WHEN c.level = 'region' THEN {_share('c.sales', 'k.n')} END AS density
FROM c LEFT JOIN p ON {_SAME_PLACE.replace('x.', 'p.')} LEFT JOIN u ON {_SAME_PLACE.replace('x.', 'u.')}
LEFT JOIN k ON k.region IS NOT DISTINCT FROM c.region"""

_SALE_LINES = f"""l AS (SELECT d.*, o.user_id FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id
           WHERE o.{SALE} AND {_date('o.created_at')} {_MONTH_30})"""

PRODUCT_PROFIT = f"""WITH {_SALE_LINES},
g AS (SELECT l.product_id, sum(total_price) AS s, CAST(sum(quantity) AS BIGINT) AS q, sum(0.6 * p.price * quantity) AS c
      FROM l JOIN products p ON l.product_id = p.product_id GROUP BY ROLLUP (l.product_id))
SELECT product_id, {_round('s', 2)} AS sales, q AS quantity, {_round('c', 2)} AS cost, {_round('s - c', 2)} AS profit,
       {_round('CASE WHEN s <> 0 THEN (s - c)::DOUBLE / s::DOUBLE END', 4)} AS margin, {_round(_share('s', 'q'), 2)} AS avg_price FROM g"""

SALES_MIX = _with(DIM_PRODUCT_CTE, _SALE_LINES) + f""", o AS (SELECT * FROM shop_orders WHERE {SALE} AND {_date('created_at')} {_MONTH_30}),
g AS (SELECT 'channel' AS breakdown, order_source AS value, sum(actual_amount) AS s, count(*) AS n FROM o GROUP BY 2
      UNION ALL SELECT 'region', region, sum(actual_amount), count(*) FROM o GROUP BY 2
      UNION ALL SELECT 'category', p.category_name, sum(l.total_price), count(DISTINCT l.order_id) FROM l LEFT JOIN dim_product p ON l.product_id = p.product_id GROUP BY 2)
SELECT breakdown, value, CAST(s AS DECIMAL(22,2)) AS sales, n AS order_count, {_round(_share('s', 'sum(s) OVER (PARTITION BY breakdown)'), 4)} AS share FROM g"""

STOCK_SUMMARY = _with(BALANCE_CTE) + f""", b AS (SELECT b.*, p.category_id, p.price FROM balance b JOIN products p ON b.product_id = p.product_id WHERE b.dt = DATE '2023-12-31'),
g AS (SELECT grouping(category_id) AS g, category_id, count(*) AS n, CAST(sum(closing_stock) AS BIGINT) AS u, sum(closing_stock * price) AS v,
             count(*) FILTER (WHERE closing_stock <= safety_stock) AS low, count(*) FILTER (WHERE closing_stock >= max_stock) AS high FROM b GROUP BY ROLLUP (category_id))
SELECT CASE WHEN g = 1 THEN 'total' ELSE 'category' END AS level, category_id, n AS product_count, u AS stock_units, CAST(v AS DECIMAL(38,2)) AS stock_value,
       low AS low_count, high AS overstock_count, CASE WHEN g = 1 THEN 1.0 ELSE {_round(_share('v', '(SELECT v FROM g WHERE g = 1)'), 4)} END AS value_share FROM g"""

ABC_STOCK_CLASSES = _with(BALANCE_CTE) + f""", b AS (SELECT b.product_id, CAST(greatest(closing_stock, 0) * p.price AS DECIMAL(38,2)) AS v
      FROM balance b JOIN products p ON b.product_id = p.product_id WHERE b.dt = DATE '2023-12-31'),
r AS (SELECT *, sum(v) OVER (ORDER BY v DESC, product_id ROWS UNBOUNDED PRECEDING) AS run, sum(v) OVER () AS t FROM b)
SELECT product_id, v AS stock_value, {_round(_share('run', 't'), 6)} AS cum_share,
       CASE WHEN {_share('run - v', 't')} < 0.8 THEN 'A' WHEN {_share('run - v', 't')} < 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM r"""

_VALUE_TURNOVER_CTE = f"""c AS (SELECT d.product_id, sum(d.quantity * 0.6 * p.price) AS c FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id
      JOIN products p ON d.product_id = p.product_id WHERE o.{SALE} AND {_date('o.created_at')} BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY 1),
s AS (SELECT b.product_id, p.category_id, sum(b.closing_stock * 0.6 * p.price)::DOUBLE / count(*) AS v FROM balance b JOIN products p ON b.product_id = p.product_id
      WHERE b.dt BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' GROUP BY 1, 2),
r AS (SELECT s.product_id, s.category_id, coalesce(c.c, 0)::DOUBLE AS cogs, s.v AS avg_stock_value,
             CASE WHEN s.v > 0 THEN coalesce(c.c, 0)::DOUBLE / s.v END AS turnover_rate FROM s LEFT JOIN c ON s.product_id = c.product_id),
vt AS (SELECT *, CAST(CASE WHEN turnover_rate <> 0 THEN round(365.0::DOUBLE / turnover_rate) END AS INTEGER) AS turnover_days, 4.0::DOUBLE AS benchmark,
             CASE WHEN turnover_rate IS NULL OR turnover_rate < 4.0::DOUBLE * 0.7 THEN 'stagnant' WHEN turnover_rate < 4.0::DOUBLE * 0.9 THEN 'too_high'
                  WHEN turnover_rate > 4.0::DOUBLE * 1.2 THEN 'too_low' ELSE 'normal' END AS status FROM r)"""

VALUE_TURNOVER = _with(BALANCE_CTE, _VALUE_TURNOVER_CTE) + "SELECT * FROM vt"

PURCHASE_VS_SALES = _with(PURCHASE_LINES_CTE) + f""", e AS (
  SELECT category_id, amount AS p, 0 AS s FROM purchase_lines WHERE purchase_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
  UNION ALL SELECT p.category_id, 0, d.total_price FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id LEFT JOIN products p ON d.product_id = p.product_id
  WHERE o.{SALE} AND {_date('o.created_at')} BETWEEN DATE '2022-01-01' AND DATE '2023-12-31')
SELECT category_id, CAST(sum(p) AS DECIMAL(33,2)) AS purchases, CAST(sum(s) AS DECIMAL(22,2)) AS sales, CAST(sum(s) - sum(p) AS DECIMAL(34,2)) AS gross_profit FROM e GROUP BY 1"""

PRODUCT_RANK_CHANGE = f"""WITH g AS (SELECT CAST(date_trunc('month', {_date('o.created_at')}) AS DATE) AS m, d.product_id, sum(d.total_price) AS a,
             coalesce(sum(d.total_price) FILTER (WHERE o.{SALE}), 0) AS p, coalesce(sum(d.quantity) FILTER (WHERE o.{SALE}), 0) AS q,
             count(DISTINCT o.user_id) FILTER (WHERE o.{SALE}) AS b FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY m ORDER BY p DESC, product_id) AS INTEGER) AS n FROM g)
SELECT r.m AS period_start, r.product_id, CAST(r.a AS DECIMAL(22,2)) AS ordered_amount, CAST(r.p AS DECIMAL(22,2)) AS paid_amount, CAST(r.q AS BIGINT) AS quantity,
       r.b AS buyer_count, r.n AS rank_num, x.n - r.n AS rank_change FROM r LEFT JOIN r x ON x.product_id = r.product_id AND x.m = r.m - INTERVAL 1 MONTH"""

PRODUCT_FUNNEL = f"""WITH {CLEAN_CTE},
e AS (SELECT item_id AS product_id, count(*) FILTER (WHERE behavior_type = 'view') AS v, count(*) FILTER (WHERE behavior_type = 'click') AS k,
             count(*) FILTER (WHERE behavior_type = 'cart') AS c, count(*) FILTER (WHERE behavior_type = 'order') AS o
      FROM cleaned WHERE item_id IS NOT NULL AND year(event_time) = 2023 GROUP BY 1),
p AS (SELECT d.product_id, count(DISTINCT d.order_id) AS n, count(DISTINCT o.user_id) AS b, sum(d.total_price) AS a FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id
      WHERE o.{SALE} AND year({_date('o.created_at')}) = 2023 GROUP BY 1),
j AS (SELECT coalesce(e.product_id, p.product_id) AS product_id, coalesce(v, 0) AS v, coalesce(k, 0) AS k, coalesce(c, 0) AS c, coalesce(o, 0) AS o,
             coalesce(n, 0) AS n, coalesce(b, 0) AS b, CAST(coalesce(a, 0) AS DECIMAL(22,2)) AS a FROM e FULL JOIN p ON e.product_id = p.product_id)
SELECT product_id, v AS view_count, k AS click_count, c AS cart_count, o AS order_event_count, n AS paid_orders, b AS buyers, a AS paid_amount,
       {_round(_share('k', 'v'), 4)} AS click_rate, {_round(_share('c', 'k'), 4)} AS cart_rate, {_round(_share('o', 'c'), 4)} AS order_rate,
       {_round(_share('n', 'o'), 4)} AS pay_rate, {_round(_share('a', 'b'), 2)} AS amount_per_buyer FROM j"""

TRADE_STATS = f"""WITH o AS (SELECT *, {_date('created_at')} AS d, min({_date('created_at')}) OVER (PARTITION BY user_id) AS f FROM shop_orders),
g AS (SELECT d, count(*) AS n, sum(total_amount) AS a, coalesce(sum(actual_amount) FILTER (WHERE {SALE}), 0) AS p, count(DISTINCT user_id) AS b,
             count(DISTINCT user_id) FILTER (WHERE f = d) AS nb, count(*) FILTER (WHERE {SALE}) AS np FROM o GROUP BY d),
l AS (SELECT o.d, count(DISTINCT x.product_id) AS a, count(DISTINCT p.category_id) AS b, count(DISTINCT p.brand_id) AS c
      FROM order_details x JOIN o ON x.order_id = o.order_id LEFT JOIN products p ON x.product_id = p.product_id GROUP BY 1),
y AS (SELECT {_date('create_time')} AS d, count(*) FILTER (WHERE status = 'success') AS ok, count(*) AS n FROM payments GROUP BY 1),
r AS (SELECT {_date('refund_time')} AS d, count(DISTINCT order_id) AS n FROM refunds WHERE status = 'completed' GROUP BY 1)
SELECT g.d AS period_start, g.n AS order_count, CAST(g.a AS DECIMAL(22,2)) AS ordered_amount, CAST(g.p AS DECIMAL(22,2)) AS paid_amount, g.b AS buyer_count,
       g.nb AS new_buyers, g.b - g.nb AS returning_buyers, coalesce(l.a, 0) AS product_count, coalesce(l.b, 0) AS category_count, coalesce(l.c, 0) AS brand_count,
       {_share('g.a', 'g.n')} AS avg_order_value, {_round(_share('y.ok', 'y.n'), 4)} AS payment_success_rate, {_round(_share('r.n', 'g.np'), 4)} AS refund_rate
FROM g LEFT JOIN l ON g.d = l.d LEFT JOIN y ON g.d = y.d LEFT JOIN r ON g.d = r.d"""

EXPORT_USER_ORDER_STATS = f"""SELECT o.user_id, {_date('o.created_at')} AS order_date, count(DISTINCT o.order_id) AS order_count, CAST(sum(d.total_price) AS DECIMAL(22,2)) AS total_amount,
       sum(d.total_price)::DOUBLE / count(*) AS avg_amount, max({_date('o.created_at')}) AS last_order_date, count(DISTINCT d.product_id) AS product_count
FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id WHERE o.user_id IS NOT NULL GROUP BY 1, 2"""

USER_TRADE_30D = f"""WITH o AS (SELECT * FROM shop_orders WHERE {_date('created_at')} {_MONTH_30}),
g AS (SELECT user_id, count(*) AS n, sum(total_amount) AS a, max(total_amount) AS hi, min(total_amount) AS lo, min(created_at) AS f, max(created_at) AS z FROM o GROUP BY 1),
l AS (SELECT o.user_id, count(DISTINCT d.product_id) AS a, count(DISTINCT p.category_id) AS b, count(DISTINCT p.brand_id) AS c
      FROM order_details d JOIN o ON d.order_id = o.order_id LEFT JOIN products p ON d.product_id = p.product_id GROUP BY 1),
y AS (SELECT user_id, sum(payment_amount) AS a FROM payments WHERE status = 'success' AND {_date('create_time')} {_MONTH_30} GROUP BY 1),
r AS (SELECT user_id, sum(refund_amount) AS a FROM refunds WHERE status = 'completed' AND {_date('refund_time')} {_MONTH_30} GROUP BY 1)
SELECT g.user_id, g.n AS order_count, CAST(g.a AS DECIMAL(22,2)) AS total_amount, g.a::DOUBLE / g.n AS avg_amount, hi AS max_amount, lo AS min_amount,
       coalesce(l.a, 0) AS product_count, coalesce(l.b, 0) AS category_count, coalesce(l.c, 0) AS brand_count, {_ts('g.z')} AS last_order_time,
       CASE WHEN g.n > 1 THEN (epoch_us(g.z) - epoch_us(g.f)) / 86400000000.0::DOUBLE / (g.n - 1) END AS avg_days_between,
       CAST(coalesce(y.a, 0) AS DECIMAL(22,2)) AS paid_amount, CAST(coalesce(r.a, 0) AS DECIMAL(22,2)) AS refund_amount
FROM g LEFT JOIN l ON g.user_id = l.user_id LEFT JOIN y ON g.user_id = y.user_id LEFT JOIN r ON g.user_id = r.user_id"""

SALES_PERIOD_SUMMARY = f"""WITH {CLEAN_CTE},
w AS (SELECT * FROM (VALUES ('current', DATE '2023-12-02', DATE '2023-12-31'), ('previous', DATE '2023-11-02', DATE '2023-12-01')) v(period, a, z)),
o AS (SELECT w.period, sum(actual_amount) AS s, count(*) AS n, count(DISTINCT user_id) AS b FROM shop_orders JOIN w ON {_date('created_at')} BETWEEN w.a AND w.z WHERE {SALE} GROUP BY 1),
e AS (SELECT w.period, count(DISTINCT user_id) AS n, count(DISTINCT user_id) FILTER (WHERE behavior_type = 'order') AS b FROM cleaned JOIN w ON CAST(event_time AS DATE) BETWEEN w.a AND w.z GROUP BY 1),
j AS (SELECT w.*, CAST(coalesce(o.s, 0) AS DECIMAL(22,2)) AS s, coalesce(o.n, 0) AS n, coalesce(o.b, 0) AS b, {_round(_share('e.b', 'e.n'), 4)} AS c
      FROM w LEFT JOIN o ON w.period = o.period LEFT JOIN e ON w.period = e.period)
SELECT j.period, j.a AS period_start, j.z AS period_end, j.s AS sales, j.n AS order_count, j.b AS buyer_count, {_share('j.s', 'j.n')} AS avg_order_value, j.c AS conversion_rate,
       {_round(_change('j.s', 'p.s'), 4)} AS sales_growth, {_round(_change('j.n', 'p.n'), 4)} AS order_growth FROM j LEFT JOIN j p ON j.period = 'current' AND p.period = 'previous'"""


def _trade_30d(key: str) -> str:
    """Thirty-day trade grouped by a column of ``products``, over the group's own lines."""
    keyed = "LEFT JOIN products p ON x.product_id = p.product_id"
    return f"""WITH f AS (SELECT user_id, min({_date('created_at')}) AS f FROM shop_orders GROUP BY 1),
l AS (SELECT p.{key} AS k, x.*, o.user_id, f.f {_MONTH_30} AS is_new, CASE WHEN x.is_promotion_price THEN x.original_price * x.quantity - x.total_price ELSE 0 END AS disc
      FROM order_details x JOIN shop_orders o ON x.order_id = o.order_id JOIN f ON o.user_id = f.user_id {keyed} WHERE {_date('o.created_at')} {_MONTH_30}),
g AS (SELECT k, count(DISTINCT product_id) AS np, count(DISTINCT order_id) AS n, sum(total_price) AS a, count(DISTINCT user_id) AS b, count(DISTINCT user_id) FILTER (WHERE is_new) AS nb,
             sum(quantity) AS q, sum(unit_price)::DOUBLE / count(*) AS ap, sum(disc)::DOUBLE / count(*) AS ad, count(*) FILTER (WHERE trim(review) <> '') AS rv,
             count(rating) AS rt, count(*) FILTER (WHERE rating >= 4) AS good, count(*) FILTER (WHERE rating < 3) AS bad FROM l GROUP BY 1),
d AS (SELECT order_id, sum(refund_amount)::DOUBLE AS r FROM refunds WHERE status = 'completed' AND {_date('refund_time')} {_MONTH_30} GROUP BY 1),
t AS (SELECT order_id, sum(total_price)::DOUBLE AS t FROM order_details GROUP BY 1),
r AS (SELECT p.{key} AS k, sum(CASE WHEN t.t <> 0 THEN d.r * x.total_price::DOUBLE / t.t ELSE 0.0 END) AS a, count(DISTINCT x.order_id) AS n
      FROM order_details x JOIN d ON x.order_id = d.order_id JOIN t ON x.order_id = t.order_id {keyed} GROUP BY 1),
ev AS (SELECT DISTINCT behavior_id, item_id AS product_id, behavior_type FROM user_behavior WHERE item_id IS NOT NULL AND behavior_type IN ('cart', 'favorite') AND CAST({_parse()} AS DATE) {_MONTH_30}),
e AS (SELECT p.{key} AS k, count(*) FILTER (WHERE behavior_type = 'cart') AS c, count(*) FILTER (WHERE behavior_type = 'favorite') AS w FROM ev x {keyed} GROUP BY 1),
ks AS (SELECT k FROM g UNION SELECT k FROM r UNION SELECT k FROM e)
SELECT ks.k AS {key}, coalesce(np, 0) AS product_count, coalesce(g.n, 0) AS order_count, CAST(coalesce(g.a, 0) AS DECIMAL(22,2)) AS amount, coalesce(b, 0) AS buyer_count,
       coalesce(nb, 0) AS new_buyer_count, CAST(coalesce(q, 0) AS BIGINT) AS quantity, ap AS avg_price, ad AS avg_discount, coalesce(r.a, 0.0) AS refund_amount,
       coalesce(r.n, 0) AS refund_order_count, {_round(_share('r.n', 'g.n'), 4)} AS refund_rate, coalesce(e.c, 0) AS cart_count, coalesce(e.w, 0) AS wish_count,
       coalesce(rv, 0) AS review_count, {_round(_share('good', 'rt'), 4)} AS good_rate, {_round(_share('bad', 'rt'), 4)} AS bad_rate
FROM ks LEFT JOIN g ON ks.k IS NOT DISTINCT FROM g.k LEFT JOIN r ON ks.k IS NOT DISTINCT FROM r.k LEFT JOIN e ON ks.k IS NOT DISTINCT FROM e.k"""


CATEGORY_TRADE_30D = _trade_30d("category_id")
BRAND_TRADE_30D = _trade_30d("brand_id")

QUERIES = {
    "region_sales": REGION_SALES, "product_profit": PRODUCT_PROFIT, "sales_mix": SALES_MIX, "stock_summary": STOCK_SUMMARY,
    "abc_stock_classes": ABC_STOCK_CLASSES, "value_turnover": VALUE_TURNOVER, "purchase_vs_sales": PURCHASE_VS_SALES,
    "product_rank_change": PRODUCT_RANK_CHANGE, "product_funnel": PRODUCT_FUNNEL, "trade_stats": TRADE_STATS,
    "export_user_order_stats": EXPORT_USER_ORDER_STATS, "user_trade_30d": USER_TRADE_30D, "sales_period_summary": SALES_PERIOD_SUMMARY,
    "category_trade_30d": CATEGORY_TRADE_30D, "brand_trade_30d": BRAND_TRADE_30D,
}
