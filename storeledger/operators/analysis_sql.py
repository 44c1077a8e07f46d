"""Reference SQL (DuckDB dialect) for clickstream, analysis, trade, quality and rule queries.

Each constant is a complete query over the source tables registered as views
under their own names, written from the published rules, used as a test of
the DataFrame code. Conventions follow ``warehouse_sql``.
"""

from __future__ import annotations

from .warehouse_sql import AS_OF, _date, _round, _ts


def _parse(col: str = "behavior_time") -> str:
    return f"try_strptime({col}, '%Y-%m-%d %H:%M:%S')"


CLEAN_CTE = f"""clean AS (
  SELECT DISTINCT * FROM user_behavior),
cleaned AS (
  SELECT *, {_parse()} AS event_time FROM clean
  WHERE user_id IS NOT NULL AND behavior_type IN ('view', 'click', 'cart', 'order'))"""

CLEAN_BEHAVIOR_EVENTS = f"WITH {CLEAN_CTE}\nSELECT * FROM cleaned"

BEHAVIOR_TRANSITIONS = f"""WITH {CLEAN_CTE},
p AS (SELECT behavior_type, lead(behavior_type) OVER (PARTITION BY user_id, session_id
                                                     ORDER BY event_time NULLS FIRST, behavior_id) AS next_behavior
      FROM cleaned)
SELECT behavior_type, next_behavior, count(*) AS count FROM p GROUP BY 1, 2"""

SESSION_ACTIVITY = f"""WITH {CLEAN_CTE},
w AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start FROM cleaned WHERE event_time IS NOT NULL)
SELECT user_id, session_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS actions,
       list(behavior_type ORDER BY event_time, behavior_id) AS behaviors, min(event_time) AS session_start,
       max(event_time) AS session_end
FROM w GROUP BY user_id, session_id, window_start"""

QUALITY_TREND_DAILY = f"""WITH d AS (
  SELECT dt, count(*) AS row_count,
         100.0 * sum((user_id IS NOT NULL)::INT + (item_id IS NOT NULL)::INT + (behavior_time IS NOT NULL)::INT
                     + (location IS NOT NULL)::INT) / (count(*) * 4.0) AS c,
         100.0 * count(*) FILTER (WHERE behavior_type IN ('view', 'click', 'cart', 'order', 'favorite', 'search', 'share')
                                  AND {_parse()} IS NOT NULL) / count(*) AS a,
         100.0 * count(*) FILTER (WHERE CAST({_parse()} AS DATE) = CAST(dt AS DATE)) / count(*) AS t
  FROM user_behavior GROUP BY dt),
r AS (SELECT dt, row_count, {_round('c', 2)} AS completeness, {_round('a', 2)} AS accuracy, {_round('t', 2)} AS timeliness FROM d)
SELECT dt, row_count, completeness, accuracy, timeliness,
       {_round('coalesce(completeness - lag(completeness) OVER (ORDER BY dt), 0.0)', 2)} AS completeness_change,
       {_round('coalesce(accuracy - lag(accuracy) OVER (ORDER BY dt), 0.0)', 2)} AS accuracy_change,
       {_round('coalesce(timeliness - lag(timeliness) OVER (ORDER BY dt), 0.0)', 2)} AS timeliness_change
FROM r"""

SALE = "order_status IN (1, 2, 3)"

HOURLY_SALES = f"""WITH o AS (SELECT hour(created_at AT TIME ZONE 'UTC') AS hour, sum(actual_amount) AS s, count(*) AS n
           FROM shop_orders WHERE {SALE} AND {_date('created_at')} BETWEEN DATE '2023-12-02' AND DATE '2023-12-31'
           GROUP BY 1),
t AS (SELECT sum(s) AS total FROM o)
SELECT CAST(h.range AS INTEGER) AS hour, CAST(coalesce(o.s, 0) AS DECIMAL(22,2)) AS sales,
       CAST(coalesce(o.n, 0) AS BIGINT) AS order_count,
       {_round('CASE WHEN t.total > 0 THEN coalesce(o.s, 0)::DOUBLE / t.total::DOUBLE ELSE 0.0 END', 4)} AS share
FROM range(24) h LEFT JOIN o ON h.range = o.hour, t"""

WEEKDAY_COMPARISON = f"""WITH d AS (SELECT {_date('created_at')} AS day, sum(actual_amount) AS s FROM shop_orders
           WHERE {SALE} GROUP BY 1),
w AS (SELECT CAST(i.range AS INTEGER) AS day_of_week, CAST(DATE '2023-12-25' + CAST(i.range - 1 AS INTEGER) AS DATE) AS day_date
      FROM range(1, 8) i)
SELECT w.day_of_week, w.day_date, CAST(coalesce(a.s, 0) AS DECIMAL(22,2)) AS this_week_sales,
       CAST(coalesce(b.s, 0) AS DECIMAL(22,2)) AS last_week_sales,
       {_round('CASE WHEN coalesce(b.s, 0) <> 0 THEN (coalesce(a.s, 0)::DOUBLE - b.s::DOUBLE) / b.s::DOUBLE END', 4)} AS growth
FROM w LEFT JOIN d a ON a.day = w.day_date LEFT JOIN d b ON b.day = w.day_date - 7"""

SALES_TREND = f"""WITH p AS (SELECT {_date('created_at')} AS period_start, sum(actual_amount) AS sales, count(*) AS order_count,
                  count(DISTINCT user_id) AS buyer_count FROM shop_orders WHERE {SALE} GROUP BY 1)
SELECT p.period_start, p.sales, p.order_count, p.buyer_count, p.sales::DOUBLE / p.order_count AS avg_order_value,
       {_round('CASE WHEN q.sales <> 0 THEN (p.sales::DOUBLE - q.sales::DOUBLE) / q.sales::DOUBLE END', 4)} AS pop_growth,
       {_round('CASE WHEN y.sales <> 0 THEN (p.sales::DOUBLE - y.sales::DOUBLE) / y.sales::DOUBLE END', 4)} AS yoy_growth
FROM p LEFT JOIN p q ON q.period_start = p.period_start - 1
LEFT JOIN p y ON y.period_start = CAST(p.period_start - INTERVAL 1 YEAR AS DATE)"""

REGION_SEASONALITY = f"""WITH o AS (SELECT region, month(created_at AT TIME ZONE 'UTC') AS m, actual_amount FROM shop_orders
           WHERE {SALE} AND year(created_at AT TIME ZONE 'UTC') = 2023)
SELECT region, {', '.join(f"CAST(coalesce(sum(actual_amount) FILTER (WHERE m = {m}), 0) AS DECIMAL(22,2)) AS m{m:02d}" for m in range(1, 13))},
       CAST(sum(actual_amount) AS DECIMAL(22,2)) AS total
FROM o GROUP BY region"""

PRODUCT_DAILY_TREND = f"""WITH l AS (SELECT {_date('o.created_at')} AS day, d.total_price, d.quantity, d.order_id
           FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id
           WHERE o.{SALE} AND {_date('o.created_at')} BETWEEN DATE '2023-12-02' AND DATE '2023-12-31'),
a AS (SELECT day, sum(total_price) AS s, sum(quantity) AS q, count(DISTINCT order_id) AS n FROM l GROUP BY day)
SELECT CAST(g.d AS DATE) AS day, CAST(coalesce(a.s, 0) AS DECIMAL(22,2)) AS sales, CAST(coalesce(a.q, 0) AS BIGINT) AS quantity,
       CAST(coalesce(a.n, 0) AS BIGINT) AS order_count
FROM generate_series(TIMESTAMP '2023-12-02', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) g(d)
LEFT JOIN a ON a.day = CAST(g.d AS DATE)"""

TOP_PRODUCTS = f"""WITH a AS (SELECT d.product_id, sum(d.total_price) AS amount, CAST(sum(d.quantity) AS BIGINT) AS quantity,
                  count(DISTINCT d.order_id) AS order_count
           FROM order_details d JOIN shop_orders o ON d.order_id = o.order_id
           WHERE o.{SALE} AND {_date('o.created_at')} BETWEEN DATE '2023-12-02' AND DATE '2023-12-31' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY amount DESC, product_id) AS rn FROM a)
SELECT CAST(r.rn AS INTEGER) AS rank_num, r.product_id, p.product_name, CAST(r.amount AS DECIMAL(22,2)) AS amount, r.quantity,
       r.order_count, CASE WHEN r.quantity > 0 THEN r.amount::DOUBLE / r.quantity ELSE 0.0 END AS avg_price
FROM r LEFT JOIN products p ON r.product_id = p.product_id WHERE r.rn <= 10"""

CHURN_WARNING = f"""WITH u AS (SELECT user_id, count(*) AS order_count, {_ts('min(created_at)')} AS first_order_time,
                  {_ts('max(created_at)')} AS last_order_time
           FROM shop_orders WHERE {SALE} AND {_date('created_at')} <= {AS_OF} GROUP BY user_id),
c AS (SELECT *, CAST({AS_OF} - CAST(last_order_time AS DATE) AS INTEGER) AS inactive_days,
             CASE WHEN order_count > 1 THEN (CAST(last_order_time AS DATE) - CAST(first_order_time AS DATE))::DOUBLE / (order_count - 1) END AS avg_cycle_days
      FROM u),
r AS (SELECT *, {_round('least(1.0, inactive_days / (3.0 * CASE WHEN avg_cycle_days IS NULL OR avg_cycle_days = 0 THEN 30.0 ELSE avg_cycle_days END))', 4)} AS risk FROM c)
SELECT user_id, order_count, first_order_time, last_order_time, inactive_days, avg_cycle_days, risk,
       CASE WHEN risk >= 0.7 THEN 'high' WHEN risk >= 0.4 THEN 'medium' ELSE 'low' END AS risk_level
FROM r"""

CUSTOMER_RFM = f"""WITH dim_user AS (
  SELECT user_id, region FROM shop_users WHERE {_date('register_time')} <= {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1),
b AS (SELECT user_id, count(*) AS frequency, sum(actual_amount) AS monetary, {_ts('min(created_at)')} AS first_order,
             {_ts('max(created_at)')} AS last_order
      FROM shop_orders WHERE {SALE} AND {_date('created_at')} BETWEEN {AS_OF} - 364 AND {AS_OF} GROUP BY user_id),
m AS (SELECT *, CAST({AS_OF} - CAST(last_order AS DATE) AS INTEGER) AS recency_days FROM b),
q AS (SELECT quantile_cont(recency_days::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS rc, quantile_cont(frequency::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS fc,
             quantile_cont(monetary::DOUBLE, [0.2, 0.4, 0.6, 0.8]) AS mc FROM m),
s AS (SELECT m.*, CAST(1 + len(list_filter(q.rc, lambda c: c > m.recency_days::DOUBLE)) AS INTEGER) AS r_score,
             CAST(1 + len(list_filter(q.fc, lambda c: c < m.frequency::DOUBLE)) AS INTEGER) AS f_score,
             CAST(1 + len(list_filter(q.mc, lambda c: c < m.monetary::DOUBLE)) AS INTEGER) AS m_score
      FROM m, q)
SELECT s.user_id, u.region, s.recency_days, s.frequency, CAST(s.monetary AS DECIMAL(22,2)) AS monetary,
       s.monetary::DOUBLE / s.frequency AS avg_order_value, s.first_order, s.last_order, s.r_score, s.f_score, s.m_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'high_value'
            WHEN r_score >= 4 AND m_score >= 4 THEN 'high_potential' WHEN f_score >= 4 THEN 'loyal'
            WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'lapsed' ELSE 'general' END AS segment
FROM s LEFT JOIN dim_user u ON s.user_id = u.user_id"""

STOCK_POLICY = """
SELECT product_id, popularity_level, stock,
       CAST(floor(stock * f) AS INTEGER) AS safety_stock, CAST(floor(stock * f) AS INTEGER) AS min_stock,
       CAST(floor(1.5 * floor(stock * f)) AS INTEGER) AS reorder_point,
       CAST(CASE WHEN f IS NOT NULL THEN stock * 2 END AS INTEGER) AS max_stock
FROM (SELECT *, CASE popularity_level WHEN 'fast' THEN 0.3 WHEN 'normal' THEN 0.4 WHEN 'slow' THEN 0.5 END AS f FROM products)"""

SUPPLIER_STABILITY_SCORE = f"""
SELECT supplier_id, CAST({AS_OF} - cooperation_start_date AS INTEGER) AS cooperation_days, credit_score,
       CASE WHEN cooperation_start_date IS NOT NULL THEN {_round(f'0.6::DOUBLE * least(({AS_OF} - cooperation_start_date)::DOUBLE / 1825.0, 1.0) + 0.4::DOUBLE * (credit_score - 60)::DOUBLE / 40.0', 2)} END AS stability
FROM supplier_profiles"""

DISTRIBUTION_CHECK = f"""WITH c AS (SELECT order_status, count(*) AS n FROM shop_orders GROUP BY 1),
e AS (SELECT * FROM (VALUES (0, 0.05), (1, 0.10), (2, 0.15), (3, 0.60), (4, 0.10)) v(order_status, share)),
t AS (SELECT count(*) AS total FROM shop_orders),
j AS (SELECT coalesce(c.order_status, e.order_status) AS order_status,
             {_round('CASE WHEN t.total > 0 THEN coalesce(c.n, 0)::DOUBLE / t.total ELSE 0.0 END', 6)} AS observed_share,
             coalesce(e.share::DOUBLE, 0.0) AS expected_share
      FROM c FULL JOIN e ON c.order_status IS NOT DISTINCT FROM e.order_status, t)
SELECT order_status, observed_share, expected_share, observed_share - expected_share AS difference,
       abs(observed_share - expected_share) <= 0.05 AS passed FROM j"""

FIELD_RULE_CHECK = """WITH r AS (
  SELECT 'shop_users' AS table_name, 'email' AS check_name, 'shop_users.email' AS subject,
         count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+\\.[^@\\s]+')) AS n FROM shop_users
  UNION ALL SELECT 'shop_users', 'mobile', 'shop_users.phone',
         count(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '1[3-9][0-9]{9}')) FROM shop_users
  UNION ALL SELECT 'shop_orders', 'mobile', 'shop_orders.shipping_phone',
         count(*) FILTER (WHERE shipping_phone IS NOT NULL AND NOT regexp_full_match(shipping_phone, '1[3-9][0-9]{9}')) FROM shop_orders
  UNION ALL SELECT 'supplier_profiles', 'mobile', 'supplier_profiles.contact_phone',
         count(*) FILTER (WHERE contact_phone IS NOT NULL AND NOT regexp_full_match(contact_phone, '1[3-9][0-9]{9}')) FROM supplier_profiles
  UNION ALL SELECT 'shop_users', 'min_length', 'shop_users.username',
         count(*) FILTER (WHERE username IS NOT NULL AND length(username) < 3) FROM shop_users
  UNION ALL SELECT 'products', 'price_range', 'products.price',
         count(*) FILTER (WHERE price IS NOT NULL AND NOT (price BETWEEN 0.01 AND 1000000)) FROM products)
SELECT table_name, check_name, subject, n::DOUBLE AS observed, '0' AS expected, n = 0 AS passed FROM r"""

_REFS = [("shop_orders", "user_id", "shop_users", "user_id"), ("payments", "user_id", "shop_users", "user_id"),
         ("refunds", "user_id", "shop_users", "user_id"), ("user_behavior", "user_id", "shop_users", "user_id"),
         ("order_details", "order_id", "shop_orders", "order_id"),
         ("inventory_logs", "related_order_id", "shop_orders", "order_id"),
         ("payments", "order_id", "shop_orders", "order_id"), ("refunds", "order_id", "shop_orders", "order_id"),
         ("order_details", "product_id", "products", "product_id"),
         ("inventory_logs", "product_id", "products", "product_id"),
         ("price_history", "product_id", "products", "product_id"),
         ("user_behavior", "item_id", "products", "product_id"),
         ("products", "category_id", "product_categories", "category_id"),
         ("product_categories", "parent_id", "product_categories", "category_id"),
         ("products", "supplier_id", "supplier_profiles", "supplier_id"),
         ("shop_orders", "promotion_id", "promotions", "promotion_id"),
         ("refunds", "payment_id", "payments", "payment_id")]

ORPHAN_REFERENCE_CHECK = "WITH r AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS table_name, '{c}.{cc} -> {p}.{pc}' AS subject, count(*) AS n FROM {c} x "
    f"WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"
    for c, cc, p, pc in _REFS) + """)
SELECT table_name, 'orphans' AS check_name, subject, n::DOUBLE AS observed, '0' AS expected, n = 0 AS passed FROM r"""

TAG_ORDER_CAMPAIGNS = f"""WITH h AS (SELECT CAST(d AS DATE) AS day FROM (VALUES
    (DATE '2023-01-01', 1), (DATE '2023-01-21', 7), (DATE '2023-04-05', 1), (DATE '2023-05-01', 1),
    (DATE '2023-06-22', 1), (DATE '2023-09-29', 1), (DATE '2023-10-01', 1)) v(f, n),
    generate_series(CAST(f AS TIMESTAMP), CAST(f + n - 1 AS TIMESTAMP), INTERVAL 1 DAY) g(d)),
p AS (SELECT o.order_id, min(pr.promotion_id) AS promotion_id FROM shop_orders o JOIN promotions pr
      ON o.created_at BETWEEN pr.start_time AND pr.end_time WHERE pr.end_time >= pr.start_time GROUP BY o.order_id),
t AS (SELECT o.order_id, {_ts('o.created_at')} AS created_at, p.promotion_id,
             CASE WHEN p.promotion_id IS NOT NULL THEN 'promotion'
                  WHEN {_date('o.created_at')} IN (SELECT day FROM h) THEN 'holiday' ELSE 'normal' END AS order_source,
             o.order_source AS stored_source, o.promotion_id AS stored_promo
      FROM shop_orders o LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, created_at, promotion_id, order_source, stored_source,
       (order_source IS DISTINCT FROM stored_source) OR (promotion_id IS DISTINCT FROM stored_promo) AS differs FROM t"""

PRICE_AS_OF_ORDER = f"""
SELECT d.detail_id, d.product_id, {_ts('d.created_at')} AS probe_time, h.new_price AS logged_price,
       {_ts('h.created_at')} AS changed_at, CAST(d.original_price - h.new_price AS DECIMAL(13,2)) AS list_gap
FROM order_details d LEFT JOIN LATERAL (
  SELECT new_price, created_at FROM price_history x WHERE x.product_id = d.product_id AND x.created_at <= d.created_at
  ORDER BY x.created_at DESC, x.history_id DESC LIMIT 1) h ON true"""

REFRESH_STOCK_SNAPSHOT = """WITH l AS (
  SELECT product_id, sum(CASE WHEN change_type IN (1, 3) THEN change_quantity WHEN change_type IN (2, 4) THEN -change_quantity END) AS s
  FROM inventory_logs WHERE change_type IS NOT NULL AND product_id IN (SELECT product_id FROM products) GROUP BY 1)
SELECT p.product_id, CAST(coalesce(l.s, 0) AS BIGINT) AS stock, p.stock AS previous_stock,
       CASE WHEN coalesce(l.s, 0) = p.stock THEN 'unchanged' ELSE 'updated' END AS action
FROM products p LEFT JOIN l ON p.product_id = l.product_id"""

QUERIES = {
    "clean_behavior_events": CLEAN_BEHAVIOR_EVENTS, "behavior_transitions": BEHAVIOR_TRANSITIONS,
    "session_activity": SESSION_ACTIVITY, "quality_trend_daily": QUALITY_TREND_DAILY, "hourly_sales": HOURLY_SALES,
    "weekday_comparison": WEEKDAY_COMPARISON, "sales_trend": SALES_TREND, "region_seasonality": REGION_SEASONALITY,
    "product_daily_trend": PRODUCT_DAILY_TREND, "top_products": TOP_PRODUCTS, "churn_warning": CHURN_WARNING,
    "customer_rfm": CUSTOMER_RFM, "stock_policy": STOCK_POLICY, "supplier_stability_score": SUPPLIER_STABILITY_SCORE,
    
    "tag_order_campaigns": TAG_ORDER_CAMPAIGNS,
    "price_as_of_order": PRICE_AS_OF_ORDER, "refresh_stock_snapshot": REFRESH_STOCK_SNAPSHOT,
}
