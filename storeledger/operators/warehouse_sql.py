"""Reference SQL (DuckDB dialect) for the dimensions, facts, summaries and marts.

Each constant is a complete query over the source tables registered as views
under their own names. They restate the published rules independently of the
DataFrame code and serve as its tests. Times are converted to UTC wall time
before dates are taken; doubles are rounded through their decimal text, which
is how Spark rounds; weights are doubles so that products are floating point
on both sides.
"""

from __future__ import annotations


def _date(col: str) -> str:
    return f"CAST(({col} AT TIME ZONE 'UTC') AS DATE)"


def _ts(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


def _round(expr: str, places: int) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


AS_OF = "DATE '2023-12-31'"

DIM_USER_CTE = f"""dim_user AS (
  SELECT user_id, username, email, phone, address, region, city, user_level, {_ts('register_time')} AS register_time,
         {_ts('last_login_time')} AS last_login_time, total_orders, total_amount, promotion_sensitivity, {AS_OF} AS dt
  FROM shop_users
  WHERE {_date('register_time')} <= {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) = 1)"""

DIM_PRODUCT_CTE = f"""dim_product AS (
  SELECT p.product_id, p.product_name, p.category_id, c.category_name, p.supplier_id, s.supplier_name, p.brand_id,
         p.price, p.stock, p.unit, p.popularity_level, p.is_seasonal, p.season_type, p.min_stock, p.max_stock,
         p.reorder_point, p.safety_stock, {AS_OF} AS dt
  FROM products p
  LEFT JOIN product_categories c ON p.category_id = c.category_id
  LEFT JOIN supplier_profiles s ON p.supplier_id = s.supplier_id
  WHERE {_date('p.created_at')} <= {AS_OF})"""

DIM_SUPPLIER_CTE = f"""dim_supplier AS (
  SELECT supplier_id, supplier_name, contact_name, contact_phone, email, address, region, city, supply_capacity,
         cooperation_start_date, credit_score, supply_stability, avg_delivery_days, {AS_OF} AS dt
  FROM supplier_profiles
  WHERE cooperation_start_date <= {AS_OF}
  QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY updated_at DESC) = 1)"""

DIM_CATEGORY_CTE = f"""dim_category AS (
  SELECT category_id, category_name, parent_id, category_level, sort_order, is_seasonal, season_type, sales_volume,
         sales_amount, {AS_OF} AS dt
  FROM product_categories
  WHERE {_date('created_at')} <= {AS_OF})"""

FACT_ORDER_CTE = f"""fact_order AS (
  SELECT o.order_id, o.user_id, o.order_status, o.total_amount, o.actual_amount, o.promotion_id, o.promotion_discount,
         o.delivery_days, o.order_source, {_ts('o.created_at')} AS created_at, u.region AS user_region,
         u.city AS user_city,
         row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at, o.order_id) = 1 AS is_first_order,
         {_date('o.created_at')} AS dt
  FROM shop_orders o LEFT JOIN dim_user u ON o.user_id = u.user_id)"""

FOL_CTE = f"""fol AS (
  SELECT d.detail_id, d.order_id, d.product_id, o.user_id, o.promotion_id, o.order_status, o.delivery_days,
         p.product_name, p.category_id, p.category_name, p.supplier_id, d.quantity, d.unit_price, d.original_price,
         d.total_price,
         CAST(CASE WHEN d.is_promotion_price THEN d.original_price * d.quantity - d.total_price ELSE 0 END
              AS DECIMAL(24,2)) AS discount_amount,
         d.rating, d.is_promotion_price, {_date('o.created_at')} AS dt
  FROM order_details d
  LEFT JOIN shop_orders o ON d.order_id = o.order_id
  LEFT JOIN dim_product p ON d.product_id = p.product_id)"""


def _growth(v: str, prev: str) -> str:
    return f"CASE WHEN {prev} IS NULL THEN 0.0 WHEN {prev} = 0 THEN NULL ELSE ({v} - {prev}) / {prev} END"


PSD_CTE = f"""psd_agg AS (
  SELECT product_id, dt, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         sum(total_price) AS total_amount, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price,
         CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating, count(rating) AS rating_count,
         CAST(sum(CASE WHEN is_promotion_price THEN quantity END) AS BIGINT) AS promotion_quantity,
         sum(CASE WHEN is_promotion_price THEN total_price END) AS promotion_amount,
         sum(CASE WHEN is_promotion_price THEN discount_amount END) AS promotion_discount
  FROM fol WHERE order_status = 3 GROUP BY product_id, dt),
psd_ranked AS (
  SELECT product_id, dt, order_count, total_quantity, total_amount, avg_price, coalesce(avg_rating, 0.0) AS avg_rating,
         rating_count, coalesce(promotion_quantity, 0) AS promotion_quantity,
         coalesce(promotion_amount, 0) AS promotion_amount, coalesce(promotion_discount, 0) AS promotion_discount,
         coalesce(0.4::DOUBLE * total_quantity + 0.3::DOUBLE * order_count + 0.2::DOUBLE * rating_count
                  + 0.1::DOUBLE * avg_rating, 0.0) AS popularity_score,
         CASE WHEN total_quantity > 0 THEN coalesce(promotion_quantity, 0)::DOUBLE / total_quantity ELSE 0.0 END AS promotion_rate,
         CASE WHEN total_amount > 0 THEN coalesce(promotion_discount, 0)::DOUBLE / total_amount::DOUBLE ELSE 0.0 END AS discount_rate,
         CAST(dense_rank() OVER (PARTITION BY dt ORDER BY total_amount DESC) AS INTEGER) AS sales_rank,
         CAST(dense_rank() OVER (PARTITION BY dt ORDER BY total_quantity DESC) AS INTEGER) AS quantity_rank
  FROM psd_agg),
psd AS (
  SELECT r.product_id, r.dt, p.category_id, r.order_count, r.total_quantity, r.total_amount, r.avg_price, r.avg_rating,
         r.rating_count, r.promotion_quantity, r.promotion_amount, r.promotion_discount, r.popularity_score,
         r.promotion_rate, r.discount_rate, r.sales_rank, r.quantity_rank,
         {_growth('r.total_amount::DOUBLE', 'lag(r.total_amount::DOUBLE, 1) OVER (PARTITION BY r.product_id ORDER BY r.dt)')} AS mom_rate,
         {_growth('r.total_amount::DOUBLE', 'lag(r.total_amount::DOUBLE, 365) OVER (PARTITION BY r.product_id ORDER BY r.dt)')} AS yoy_rate
  FROM psd_ranked r JOIN dim_product p ON r.product_id = p.product_id)"""

UBD_CTE = f"""ubd_orders AS (
  SELECT user_id, dt, count(*) AS order_count, sum(total_amount) AS total_amount, sum(actual_amount) AS actual_amount,
         count(*) FILTER (WHERE is_first_order) AS first_order_count,
         count(*) FILTER (WHERE promotion_id IS NOT NULL) AS promotion_order_count,
         sum(CASE WHEN promotion_id IS NOT NULL THEN promotion_discount END) AS total_promotion_discount
  FROM fact_order GROUP BY user_id, dt),
ubd_lines AS (
  SELECT user_id, dt, count(DISTINCT product_id) AS product_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating
  FROM fol WHERE user_id IS NOT NULL GROUP BY user_id, dt),
ubd_base AS (
  SELECT o.user_id, o.dt, u.user_level, o.order_count, o.total_amount, o.actual_amount, o.first_order_count,
         o.total_amount::DOUBLE / o.order_count AS avg_order_amount, o.promotion_order_count,
         CAST(coalesce(o.total_promotion_discount, 0) AS DECIMAL(22,2)) AS total_promotion_discount,
         coalesce(l.product_count, 0) AS product_count, coalesce(l.total_quantity, 0) AS total_quantity,
         coalesce(l.avg_rating, 0.0) AS avg_rating
  FROM ubd_orders o LEFT JOIN ubd_lines l ON o.user_id = l.user_id AND o.dt = l.dt
  LEFT JOIN dim_user u ON o.user_id = u.user_id),
ubd AS (
  SELECT *, CASE WHEN order_count > 0 THEN promotion_order_count::DOUBLE / order_count ELSE 0.0 END AS promotion_sensitivity,
         CASE WHEN total_amount > 0 THEN total_promotion_discount::DOUBLE / total_amount::DOUBLE ELSE 0.0 END AS discount_sensitivity,
         0.4::DOUBLE * total_amount::DOUBLE + 0.3::DOUBLE * order_count + 0.2::DOUBLE * product_count
           + 0.1::DOUBLE * avg_rating AS customer_value,
         {_growth('total_amount::DOUBLE', 'lag(total_amount::DOUBLE, 1) OVER (PARTITION BY user_id ORDER BY dt)')} AS mom_rate,
         {_growth('total_amount::DOUBLE', 'lag(total_amount::DOUBLE, 365) OVER (PARTITION BY user_id ORDER BY dt)')} AS yoy_rate
  FROM ubd_base)"""

SPD_CTE = f"""spd_agg AS (
  SELECT supplier_id, dt, count(DISTINCT product_id) AS product_count, count(DISTINCT category_id) AS category_count,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(total_price) AS total_sales,
         CAST(sum(delivery_days) AS DOUBLE) / count(delivery_days) AS avg_delivery_days,
         CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating,
         count(*) FILTER (WHERE is_promotion_price) AS promotion_lines, count(*) AS total_deliveries,
         count(*) FILTER (WHERE delivery_days <= 3) AS on_time_lines, count(*) FILTER (WHERE rating < 3) AS issue_lines
  FROM fol WHERE order_status = 3 AND supplier_id IN (SELECT supplier_id FROM dim_supplier)
  GROUP BY supplier_id, dt),
spd AS (
  SELECT *, on_time_lines::DOUBLE / total_deliveries AS on_time_rate,
         issue_lines::DOUBLE / total_deliveries AS quality_issue_rate,
         CAST(dense_rank() OVER (PARTITION BY dt ORDER BY total_sales DESC) AS INTEGER) AS sales_rank,
         0.3::DOUBLE * total_sales::DOUBLE + 30.0::DOUBLE * (on_time_lines::DOUBLE / total_deliveries)
           + 20.0::DOUBLE * (1.0::DOUBLE - issue_lines::DOUBLE / total_deliveries) + 4.0::DOUBLE * avg_rating AS supplier_score,
         {_growth('total_sales::DOUBLE', 'lag(total_sales::DOUBLE, 1) OVER (PARTITION BY supplier_id ORDER BY dt)')} AS mom_rate,
         {_growth('total_sales::DOUBLE', 'lag(total_sales::DOUBLE, 365) OVER (PARTITION BY supplier_id ORDER BY dt)')} AS yoy_rate
  FROM spd_agg)"""

PED_CTE = f"""ped_lines AS (
  SELECT * FROM fol WHERE order_status = 3 AND promotion_id IN (SELECT promotion_id FROM promotions)),
ped_cust AS (
  SELECT promotion_id, dt, user_id, count(*) AS lines, sum(total_price) AS amount
  FROM ped_lines GROUP BY promotion_id, dt, user_id),
ped_c AS (
  SELECT promotion_id, dt, count(*) AS customer_count, CAST(sum(lines) AS DOUBLE) / count(*) AS avg_customer_lines,
         CAST(sum(amount) AS DOUBLE) / count(*) AS avg_customer_amount,
         count(*) FILTER (WHERE lines > 1) AS repeat_customer_count
  FROM ped_cust GROUP BY promotion_id, dt),
ped_r AS (
  SELECT promotion_id, dt, count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
         count(DISTINCT category_id) AS category_count, list_sort(list(DISTINCT category_name)) AS categories,
         sum(total_price) AS total_sales, sum(discount_amount) AS total_discount
  FROM ped_lines GROUP BY promotion_id, dt),
ped_j AS (
  SELECT r.promotion_id, r.dt, p.promotion_name, p.promotion_type, r.order_count, c.customer_count, r.product_count,
         r.category_count, r.categories, r.total_sales, r.total_discount, c.avg_customer_lines, c.avg_customer_amount,
         c.repeat_customer_count,
         CASE WHEN r.total_discount > 0 THEN (r.total_sales::DOUBLE - r.total_discount::DOUBLE) / r.total_discount::DOUBLE ELSE 0.0 END AS promotion_roi,
         CASE WHEN c.customer_count > 0 THEN c.repeat_customer_count::DOUBLE / c.customer_count ELSE 0.0 END AS retention_rate,
         CASE WHEN r.total_sales > 0 THEN r.total_discount::DOUBLE / r.total_sales::DOUBLE ELSE 0.0 END AS avg_discount_rate
  FROM ped_r r JOIN ped_c c ON r.promotion_id = c.promotion_id AND r.dt = c.dt
  JOIN promotions p ON r.promotion_id = p.promotion_id),
ped AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY dt ORDER BY promotion_roi DESC) AS INTEGER) AS roi_rank,
         0.4::DOUBLE * promotion_roi + 30.0::DOUBLE * retention_rate + 30.0::DOUBLE * (1.0::DOUBLE - avg_discount_rate) AS effectiveness_score,
         {_growth('total_sales::DOUBLE', 'lag(total_sales::DOUBLE, 1) OVER (PARTITION BY promotion_id ORDER BY dt)')} AS mom_rate,
         {_growth('total_sales::DOUBLE', 'lag(total_sales::DOUBLE, 365) OVER (PARTITION BY promotion_id ORDER BY dt)')} AS yoy_rate
  FROM ped_j)"""

ORDER_SUMMARY_CTE = f"""order_summary AS (
  SELECT order_id, user_id, total_amount AS order_amount, promotion_id IS NOT NULL AS is_promotion, order_status,
         {_ts('created_at')} AS create_time, {_date('created_at')} AS dt
  FROM shop_orders)"""

BALANCE_CTE = f"""bal_daily AS (
  SELECT product_id, {_date('created_at')} AS dt,
         CAST(sum(CASE WHEN change_type = 2 THEN -change_quantity ELSE change_quantity END) AS BIGINT) AS change
  FROM inventory_logs WHERE {_date('created_at')} <= DATE '2023-12-31' GROUP BY 1, 2),
bal_first AS (
  SELECT product_id, min(dt) AS first_day,
         CAST(sum(CASE WHEN dt < DATE '2022-01-01' THEN change ELSE 0 END) AS BIGINT) AS opening
  FROM bal_daily GROUP BY product_id),
bal_days AS (
  SELECT f.product_id, f.opening, CAST(g.d AS DATE) AS dt
  FROM bal_first f, generate_series(CAST(greatest(f.first_day, DATE '2022-01-01') AS TIMESTAMP),
                                    TIMESTAMP '2023-12-31', INTERVAL 1 DAY) AS g(d)),
balance AS (
  SELECT d.product_id, d.dt,
         CAST(d.opening + sum(coalesce(b.change, 0)) OVER (PARTITION BY d.product_id ORDER BY d.dt
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_stock,
         CAST(coalesce(b.change, 0) AS BIGINT) AS day_change, p.safety_stock, p.max_stock
  FROM bal_days d LEFT JOIN bal_daily b ON d.product_id = b.product_id AND d.dt = b.dt
  LEFT JOIN products p ON d.product_id = p.product_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


DIM_USER = _with(DIM_USER_CTE) + "SELECT * FROM dim_user"
DIM_PRODUCT = _with(DIM_PRODUCT_CTE) + "SELECT * FROM dim_product"
DIM_SUPPLIER = _with(DIM_SUPPLIER_CTE) + "SELECT * FROM dim_supplier"
DIM_CATEGORY = _with(DIM_CATEGORY_CTE) + "SELECT * FROM dim_category"
FACT_ORDER = _with(DIM_USER_CTE, FACT_ORDER_CTE) + "SELECT * FROM fact_order"
FACT_ORDER_LINE = _with(DIM_PRODUCT_CTE, FOL_CTE) + "SELECT * FROM fol"

FACT_STOCK_MOVEMENT = f"""
WITH l AS (
  SELECT l.*, CASE WHEN l.change_type = 2 THEN -l.change_quantity ELSE l.change_quantity END AS signed_quantity,
         coalesce(lag(l.after_quantity) OVER (PARTITION BY l.product_id ORDER BY l.created_at, l.log_id), 0) AS before_q
  FROM inventory_logs l)
SELECT l.log_id, l.product_id, p.product_name, p.category_id, l.change_type, CAST(l.signed_quantity AS INTEGER) AS signed_quantity,
       CAST(l.before_q AS INTEGER) AS before_quantity, CAST(l.before_q + l.signed_quantity AS INTEGER) AS after_quantity,
       l.related_order_id, {_ts('l.created_at')} AS created_at, {_date('l.created_at')} AS dt
FROM l LEFT JOIN products p ON l.product_id = p.product_id"""

FACT_PRICE_CHANGE = f"""
WITH h AS (
  SELECT h.*, lag(h.new_price) OVER (PARTITION BY h.product_id ORDER BY h.created_at, h.history_id) AS prev
  FROM price_history h),
r AS (
  SELECT h.*, CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN NULL
                   ELSE CAST(new_price - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS rate
  FROM h)
SELECT r.history_id, r.product_id, p.product_name, r.prev AS old_price, r.new_price, r.rate AS price_change_rate,
       CASE WHEN r.rate > 0 THEN 'up' WHEN r.rate < 0 THEN 'down' ELSE 'flat' END AS change_direction,
       {_ts('r.created_at')} AS created_at, {_date('r.created_at')} AS dt
FROM r LEFT JOIN products p ON r.product_id = p.product_id"""

FACT_PROMOTION = _with(DIM_PRODUCT_CTE, FOL_CTE) + f"""
, a AS (
  SELECT promotion_id, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS participant_count,
         sum(discount_amount) AS total_discount, sum(total_price) AS total_sales
  FROM fol WHERE is_promotion_price AND promotion_id IS NOT NULL GROUP BY promotion_id)
SELECT p.promotion_id, p.promotion_name, p.promotion_type, {_ts('p.start_time')} AS start_time, {_ts('p.end_time')} AS end_time,
       coalesce(a.order_count, 0) AS order_count, coalesce(a.participant_count, 0) AS participant_count,
       CAST(coalesce(a.total_discount, 0) AS DECIMAL(34,2)) AS total_discount,
       CAST(coalesce(a.total_sales, 0) AS DECIMAL(22,2)) AS total_sales,
       CASE WHEN a.total_discount > 0 THEN a.total_sales::DOUBLE / a.total_discount::DOUBLE ELSE 0.0 END AS promotion_roi
FROM promotions p LEFT JOIN a ON p.promotion_id = a.promotion_id"""

FACT_PAYMENT = f"""
SELECT payment_id, order_id, user_id, payment_method, payment_amount, currency, exchange_rate, status,
       {_ts('payment_time')} AS payment_time, coalesce(status = 'success', false) AS is_success, {_date('create_time')} AS dt
FROM payments"""

FACT_REFUND = f"""
SELECT refund_id, order_id, payment_id, user_id, refund_amount, refund_type, refund_reason, status,
       {_ts('create_time')} AS apply_time,
       CASE WHEN status IN ('approved', 'rejected', 'completed') THEN {_ts('update_time')} END AS audit_time,
       {_ts('refund_time')} AS complete_time, coalesce(status = 'completed', false) AS is_completed,
       {_date('create_time')} AS dt
FROM refunds"""

PURCHASE_LINES_CTE = f"""purchase_lines AS (
  SELECT l.log_id AS purchase_line_id, l.product_id, p.supplier_id, p.category_id, l.change_quantity AS quantity,
         CAST(round(0.6 * p.price, 2) AS DECIMAL(12,2)) AS unit_cost,
         CAST(CAST(round(0.6 * p.price, 2) AS DECIMAL(12,2)) * l.change_quantity AS DECIMAL(23,2)) AS amount,
         {_ts('l.created_at')} AS received_at, {_date('l.created_at')} AS purchase_date
  FROM inventory_logs l JOIN products p ON l.product_id = p.product_id
  WHERE l.change_type = 1)"""

PURCHASE_LINES = _with(PURCHASE_LINES_CTE) + "SELECT * FROM purchase_lines"

SUPPLIER_PURCHASES = _with(PURCHASE_LINES_CTE) + """
SELECT supplier_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS purchase_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(amount) AS DECIMAL(33,2)) AS total_spend,
       CASE WHEN sum(quantity) > 0 THEN sum(amount)::DOUBLE / sum(quantity) ELSE 0.0 END AS avg_unit_cost,
       count(DISTINCT product_id) AS product_count
FROM purchase_lines GROUP BY 1, 2"""

PRODUCT_SALES_DAILY = _with(DIM_PRODUCT_CTE, FOL_CTE, PSD_CTE) + "SELECT * FROM psd"

USER_BEHAVIOR_DAILY = _with(DIM_USER_CTE, DIM_PRODUCT_CTE, FACT_ORDER_CTE, FOL_CTE, UBD_CTE) + """
SELECT user_id, dt, user_level, order_count, total_amount, actual_amount, first_order_count, avg_order_amount,
       promotion_order_count, total_promotion_discount, product_count, total_quantity, avg_rating, promotion_sensitivity,
       discount_sensitivity, customer_value, mom_rate, yoy_rate FROM ubd"""

SUPPLIER_PERFORMANCE_DAILY = _with(DIM_PRODUCT_CTE, DIM_SUPPLIER_CTE, FOL_CTE, SPD_CTE) + """
SELECT supplier_id, dt, product_count, category_count, total_quantity, total_sales, avg_delivery_days, avg_rating,
       promotion_lines, total_deliveries, on_time_rate, quality_issue_rate, sales_rank, supplier_score, mom_rate, yoy_rate
FROM spd"""

PROMOTION_EFFECT_DAILY = _with(DIM_PRODUCT_CTE, FOL_CTE, PED_CTE) + "SELECT * FROM ped"

ORDER_SUMMARY = _with(ORDER_SUMMARY_CTE) + "SELECT * FROM order_summary"

STOCK_DAILY_BALANCE = _with(BALANCE_CTE) + "SELECT * FROM balance"

PROMOTION_CUSTOMERS_CTE = f"""pcd_u AS (
  SELECT promotion_id, {_date('created_at')} AS dt, user_id, count(*) AS n, sum(actual_amount) AS amt
  FROM shop_orders WHERE order_status = 3 AND promotion_id IS NOT NULL GROUP BY 1, 2, 3),
pcd AS (
  SELECT promotion_id, dt, count(user_id) AS customer_count, CAST(sum(n) AS BIGINT) AS order_count,
         CAST(sum(amt) AS DECIMAL(22,2)) AS total_amount, count(user_id) FILTER (WHERE n > 1) AS repeat_purchase_count
  FROM pcd_u GROUP BY 1, 2)"""

PROMOTION_CUSTOMERS_DAILY = _with(PROMOTION_CUSTOMERS_CTE) + "SELECT * FROM pcd"

ITS_CTE = f"""its_stock AS (
  SELECT product_id, CAST(sum(CASE WHEN change_type = 2 THEN -change_quantity ELSE change_quantity END) AS BIGINT) AS current_stock,
         count(*) FILTER (WHERE change_type = 1) AS reorder_times
  FROM inventory_logs WHERE {_date('created_at')} <= {AS_OF} GROUP BY product_id),
its_daily AS (
  SELECT product_id, dt, sum(quantity) AS q FROM fol WHERE order_status = 3 AND dt <= {AS_OF} GROUP BY 1, 2),
its_sales AS (SELECT product_id, CAST(sum(q) AS DOUBLE) / count(q) AS avg_daily_sales FROM its_daily GROUP BY 1),
its_j AS (
  SELECT s.product_id, p.category_id, s.current_stock, d.avg_daily_sales, s.reorder_times, p.safety_stock AS s,
         p.reorder_point AS r, p.max_stock AS m,
         CASE WHEN d.avg_daily_sales > 0 THEN s.current_stock::DOUBLE / d.avg_daily_sales ELSE 999999.0 END AS turnover_days,
         CASE WHEN s.current_stock > 0 THEN d.avg_daily_sales / s.current_stock::DOUBLE ELSE 0.0 END AS turnover_rate
  FROM its_stock s JOIN its_sales d ON s.product_id = d.product_id JOIN dim_product p ON s.product_id = p.product_id),
its AS (
  SELECT product_id, {AS_OF} AS dt, category_id, current_stock, avg_daily_sales, reorder_times, turnover_days, turnover_rate,
         CASE WHEN current_stock <= s THEN 'low' WHEN current_stock <= r THEN 'reorder'
              WHEN current_stock > m THEN 'overstock' ELSE 'normal' END AS stock_status,
         CASE WHEN current_stock = 0 THEN 0.0 WHEN current_stock <= s THEN 40.0 WHEN current_stock <= r THEN 60.0
              WHEN current_stock <= m THEN 100.0 WHEN current_stock > m * 1.5 THEN 40.0 WHEN current_stock > m THEN 70.0
              ELSE 90.0 END AS stock_health_score,
         0.4::DOUBLE * (CASE WHEN turnover_days <= 30 THEN 100.0 WHEN turnover_days <= 60 THEN 80.0
                             WHEN turnover_days <= 90 THEN 60.0 ELSE 40.0 END)
         + 0.4::DOUBLE * (CASE WHEN current_stock = 0 THEN 0.0 WHEN current_stock <= s THEN 40.0 WHEN current_stock <= r THEN 60.0
              WHEN current_stock <= m THEN 100.0 WHEN current_stock > m * 1.5 THEN 40.0 WHEN current_stock > m THEN 70.0
              ELSE 90.0 END)
         + 0.2::DOUBLE * (CASE WHEN reorder_times <= 5 THEN 100.0 WHEN reorder_times <= 10 THEN 80.0
                               WHEN reorder_times <= 15 THEN 60.0 ELSE 40.0 END) AS inventory_efficiency_score
  FROM its_j)"""

INVENTORY_TURNOVER_SUMMARY = _with(DIM_PRODUCT_CTE, FOL_CTE, ITS_CTE) + "SELECT * FROM its"

CATEGORY_TURNOVER = _with(DIM_PRODUCT_CTE, FOL_CTE, ITS_CTE) + """
SELECT category_id, dt, count(*) AS product_count, avg(turnover_days) AS avg_turnover_days,
       avg(turnover_rate) AS avg_turnover_rate, avg(inventory_efficiency_score) AS avg_efficiency_score,
       count(*) FILTER (WHERE stock_status = 'low') AS low_stock_count,
       count(*) FILTER (WHERE stock_status = 'overstock') AS overstock_count
FROM its GROUP BY category_id, dt"""

USER_LIFETIME_STATS = _with(DIM_USER_CTE) + f"""
, o AS (SELECT * FROM shop_orders WHERE {_date('created_at')} <= {AS_OF}),
pu AS (
  SELECT user_id, count(*) AS order_count, sum(total_amount) AS total_amount,
         CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_amount,
         count(*) FILTER (WHERE promotion_id IS NOT NULL) AS promotion_order_count,
         sum(CASE WHEN promotion_id IS NOT NULL THEN promotion_discount END) AS total_promotion_discount
  FROM o GROUP BY user_id),
pp AS (SELECT o.user_id, count(DISTINCT d.product_id) AS product_count
       FROM order_details d JOIN o ON d.order_id = o.order_id GROUP BY o.user_id)
SELECT u.user_id, u.user_level, coalesce(pu.order_count, 0) AS order_count,
       CAST(pu.total_amount AS DECIMAL(22,2)) AS total_amount, pu.avg_order_amount,
       coalesce(pu.promotion_order_count, 0) AS promotion_order_count,
       CAST(pu.total_promotion_discount AS DECIMAL(22,2)) AS total_promotion_discount,
       coalesce(pp.product_count, 0) AS product_count, {AS_OF} AS dt
FROM dim_user u LEFT JOIN pu ON u.user_id = pu.user_id LEFT JOIN pp ON u.user_id = pp.user_id"""

PRODUCT_LIFETIME_STATS = _with(DIM_PRODUCT_CTE, FOL_CTE) + f"""
, a AS (
  SELECT product_id, count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         sum(total_price) AS total_amount, CAST(sum(unit_price) AS DOUBLE) / count(unit_price) AS avg_price,
         CAST(sum(CASE WHEN is_promotion_price THEN quantity END) AS BIGINT) AS promotion_quantity,
         sum(CASE WHEN is_promotion_price THEN total_price END) AS promotion_amount,
         CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating
  FROM fol WHERE dt <= {AS_OF} GROUP BY product_id)
SELECT p.product_id, p.category_id, p.category_name, coalesce(a.order_count, 0) AS order_count, a.total_quantity,
       CAST(a.total_amount AS DECIMAL(22,2)) AS total_amount, a.avg_price, a.promotion_quantity,
       CAST(a.promotion_amount AS DECIMAL(22,2)) AS promotion_amount, a.avg_rating, {AS_OF} AS dt
FROM dim_product p LEFT JOIN a ON p.product_id = a.product_id"""

# ---- marts ------------------------------------------------------------------

USER_VALUE_MART = _with(DIM_USER_CTE, DIM_PRODUCT_CTE, FACT_ORDER_CTE, FOL_CTE, UBD_CTE) + f"""
SELECT dt, user_level, count(*) AS user_count, {_round('CAST(sum(order_count) AS DOUBLE) / count(*)', 2)} AS avg_order_count,
       {_round('CAST(sum(total_amount) AS DOUBLE) / count(*)', 2)} AS avg_customer_value,
       {_round('CAST(sum(total_amount) AS DOUBLE) / count(*)', 2)} AS avg_total_amount
FROM ubd GROUP BY dt, user_level"""

PROMO_SENSITIVITY_MART = _with(DIM_USER_CTE, DIM_PRODUCT_CTE, FACT_ORDER_CTE, FOL_CTE, UBD_CTE) + f"""
SELECT dt, user_level, count(*) AS user_count, {_round('avg(discount_sensitivity)', 4)} AS avg_discount_sensitivity,
       {_round('CAST(sum(promotion_order_count) AS DOUBLE) / count(*)', 2)} AS avg_promotion_orders,
       {_round('CAST(sum(total_promotion_discount) AS DOUBLE) / count(*)', 2)} AS avg_promotion_discount
FROM ubd GROUP BY dt, user_level"""

USER_SPEND_TREND = _with(DIM_USER_CTE, DIM_PRODUCT_CTE, FACT_ORDER_CTE, FOL_CTE, UBD_CTE) + f"""
, m AS (SELECT user_id, CAST(date_trunc('month', dt) AS DATE) AS month, sum(total_amount)::DOUBLE AS amount FROM ubd GROUP BY 1, 2)
SELECT m.month, m.user_id, u.user_level, {_round('m.amount', 2)} AS total_amount,
       {_round("CASE WHEN p1.amount IS NULL OR p1.amount = 0 THEN 0.0 ELSE (m.amount - p1.amount) / p1.amount END", 4)} AS mom_rate,
       {_round("CASE WHEN p12.amount IS NULL OR p12.amount = 0 THEN 0.0 ELSE (m.amount - p12.amount) / p12.amount END", 4)} AS yoy_rate
FROM m LEFT JOIN m p1 ON m.user_id = p1.user_id AND p1.month = m.month - INTERVAL 1 MONTH
LEFT JOIN m p12 ON m.user_id = p12.user_id AND p12.month = m.month - INTERVAL 12 MONTH
LEFT JOIN dim_user u ON m.user_id = u.user_id"""


def _norm(col: str, part: str = "dt") -> str:
    return (f"CASE WHEN max({col}) OVER (PARTITION BY {part}) <> min({col}) OVER (PARTITION BY {part}) "
            f"THEN ({col} - min({col}) OVER (PARTITION BY {part})) / "
            f"(max({col}) OVER (PARTITION BY {part}) - min({col}) OVER (PARTITION BY {part})) END")


HOT_PRODUCT_RANK = _with(DIM_PRODUCT_CTE, FOL_CTE, PSD_CTE) + f"""
, b AS (SELECT dt, product_id, category_id, total_quantity, total_amount::DOUBLE AS total_amount, avg_rating FROM psd),
s AS (SELECT *, 0.4::DOUBLE * ({_norm('total_quantity::DOUBLE')}) + 0.3::DOUBLE * ({_norm('total_amount')})
                + 0.3::DOUBLE * ({_norm('avg_rating')}) AS score FROM b)
SELECT dt, product_id, category_id, total_quantity, total_amount, avg_rating, {_round('score', 2)} AS popularity_score,
       CAST(row_number() OVER (PARTITION BY dt ORDER BY score DESC NULLS LAST, product_id) AS INTEGER) AS rank_num
FROM s"""

CATEGORY_SALES_MART = _with(DIM_PRODUCT_CTE, DIM_CATEGORY_CTE, FOL_CTE, PSD_CTE) + f"""
, g AS (SELECT psd.dt, c.category_name, sum(psd.total_amount) AS amount, CAST(sum(psd.total_quantity) AS BIGINT) AS total_quantity,
               avg(psd.avg_rating) AS avg_rating, count(*) AS product_count
        FROM psd LEFT JOIN dim_category c ON psd.category_id = c.category_id GROUP BY 1, 2),
t AS (SELECT *, sum(amount) OVER (PARTITION BY dt) AS day_total FROM g)
SELECT dt, category_name, {_round('amount::DOUBLE', 2)} AS total_amount, total_quantity, {_round('avg_rating', 2)} AS avg_rating,
       product_count, {_round('CASE WHEN day_total > 0 THEN amount::DOUBLE / day_total::DOUBLE ELSE 0.0 END', 4)} AS sales_ratio
FROM t"""

SUPPLIER_SCORE_RANK = _with(DIM_PRODUCT_CTE, DIM_SUPPLIER_CTE, FOL_CTE, SPD_CTE) + f"""
, s AS (SELECT dt, supplier_id, total_sales::DOUBLE AS total_sales, on_time_rate, quality_issue_rate,
               0.4::DOUBLE * ({_norm('total_sales::DOUBLE')}) + 0.3::DOUBLE * (1 - ({_norm('quality_issue_rate')}))
               + 0.3::DOUBLE * ({_norm('on_time_rate')}) AS score FROM spd)
SELECT dt, supplier_id, total_sales, {_round('on_time_rate', 4)} AS on_time_rate,
       {_round('quality_issue_rate', 4)} AS quality_issue_rate, {_round('score', 2)} AS supplier_score,
       CAST(row_number() OVER (PARTITION BY dt ORDER BY score DESC NULLS LAST, supplier_id) AS INTEGER) AS rank_num
FROM s"""

SUPPLIER_DELIVERY_MONTHLY = _with(DIM_PRODUCT_CTE, DIM_SUPPLIER_CTE, FOL_CTE, SPD_CTE) + f"""
, m AS (SELECT CAST(date_trunc('month', dt) AS DATE) AS month, supplier_id, CAST(sum(total_deliveries) AS BIGINT) AS total_deliveries,
               sum(on_time_lines) AS on_time, sum(issue_lines) AS issues, avg(avg_delivery_days) AS days
        FROM spd GROUP BY 1, 2)
SELECT m.month, m.supplier_id, m.total_deliveries,
       {_round('CASE WHEN m.total_deliveries > 0 THEN m.on_time::DOUBLE / m.total_deliveries ELSE 0.0 END', 4)} AS on_time_rate,
       {_round('CASE WHEN m.total_deliveries > 0 THEN m.issues::DOUBLE / m.total_deliveries ELSE 0.0 END', 4)} AS quality_issue_rate,
       {_round('m.days', 2)} AS avg_delivery_days,
       {_round('CASE WHEN p.total_deliveries IS NULL OR p.total_deliveries = 0 THEN 0.0 ELSE (m.total_deliveries - p.total_deliveries)::DOUBLE / p.total_deliveries END', 4)} AS mom_rate
FROM m LEFT JOIN m p ON m.supplier_id = p.supplier_id AND p.month = m.month - INTERVAL 1 MONTH"""

PROMOTION_EFFECT_RANK = _with(DIM_PRODUCT_CTE, FOL_CTE, PED_CTE) + f"""
, b AS (SELECT dt, promotion_id, total_sales::DOUBLE AS total_sales, customer_count, total_discount::DOUBLE AS total_discount,
               CASE WHEN total_discount > 0 THEN (total_sales::DOUBLE - total_discount::DOUBLE) / total_discount::DOUBLE ELSE 0.0 END AS roi,
               CASE WHEN total_sales > 0 THEN total_discount::DOUBLE / (total_sales::DOUBLE + total_discount::DOUBLE) ELSE 0.0 END AS drate
        FROM ped),
s AS (SELECT *, 0.3::DOUBLE * ({_norm('total_sales')}) + 0.3::DOUBLE * ({_norm('roi')})
                + 0.2::DOUBLE * ({_norm('customer_count::DOUBLE')}) + 0.2::DOUBLE * ({_norm('drate')}) AS score FROM b)
SELECT dt, promotion_id, total_sales, customer_count, total_discount, {_round('roi', 2)} AS promotion_roi,
       {_round('drate', 4)} AS discount_rate, {_round('score', 2)} AS effectiveness_score,
       CAST(row_number() OVER (PARTITION BY dt ORDER BY score DESC NULLS LAST, promotion_id) AS INTEGER) AS rank_num
FROM s"""

PROMOTION_CUSTOMER_MART = _with(PROMOTION_CUSTOMERS_CTE) + f"""
SELECT promotion_id, dt, customer_count,
       {_round('CASE WHEN customer_count > 0 THEN order_count::DOUBLE / customer_count ELSE 0.0 END', 2)} AS avg_user_orders,
       {_round('CASE WHEN customer_count > 0 THEN total_amount::DOUBLE / customer_count ELSE 0.0 END', 2)} AS avg_user_amount,
       {_round('CASE WHEN customer_count > 0 THEN repeat_purchase_count::DOUBLE / customer_count ELSE 0.0 END', 4)} AS retention_rate
FROM pcd"""

_TURNOVER_SCORE = ("CASE WHEN {d} <= 7 THEN 100.0 WHEN {d} <= 30 THEN 80.0 WHEN {d} <= 60 THEN 60.0 "
                   "WHEN {d} <= 90 THEN 40.0 ELSE 20.0 END")

IHD_CTE = f"""ihd_avg AS (
  SELECT b.product_id, b.dt,
         (SELECT CAST(sum(q.total_quantity) AS DOUBLE) / count(q.total_quantity) FROM psd q
          WHERE q.product_id = b.product_id AND q.dt BETWEEN b.dt - 30 AND b.dt) AS avg_daily_sales
  FROM balance b),
ihd_j AS (
  SELECT b.product_id, b.dt, b.closing_stock AS st, b.safety_stock AS s, b.max_stock AS m, a.avg_daily_sales,
         CASE WHEN a.avg_daily_sales > 0 THEN b.closing_stock::DOUBLE / a.avg_daily_sales ELSE 999999.0 END AS days
  FROM balance b JOIN ihd_avg a ON b.product_id = a.product_id AND b.dt = a.dt),
ihd AS (
  SELECT product_id, dt, st AS current_stock, s AS safety_stock, m AS max_stock, avg_daily_sales, days AS turnover_days,
         CASE WHEN st <= s THEN 'stockout_risk' WHEN st >= m THEN 'overstock' WHEN days > 90 THEN 'slow' ELSE 'normal' END AS stock_status,
         {_round(
             "0.4::DOUBLE * (CASE WHEN st <= s THEN (CASE WHEN s <> 0 THEN 100.0 * st::DOUBLE / s END) "
             "WHEN st >= m THEN (CASE WHEN m <> 0 THEN 100.0 * (2 * m - st)::DOUBLE / m END) "
             "ELSE (CASE WHEN s IS NOT NULL AND m IS NOT NULL THEN 100.0 END) END) "
             "+ 0.4::DOUBLE * (" + _TURNOVER_SCORE.format(d='days') + ") "
             "+ 0.2::DOUBLE * (CASE WHEN st >= s THEN 100.0 ELSE (CASE WHEN s <> 0 THEN 100.0 * st::DOUBLE / s END) END)", 2)}
           AS stock_health_score
  FROM ihd_j)"""

INVENTORY_HEALTH_DAILY = _with(DIM_PRODUCT_CTE, FOL_CTE, PSD_CTE, BALANCE_CTE, IHD_CTE) + "SELECT * FROM ihd"

INVENTORY_TURNOVER_MONTHLY = _with(DIM_PRODUCT_CTE, FOL_CTE, PSD_CTE, BALANCE_CTE) + f"""
, ms AS (SELECT product_id, CAST(date_trunc('month', dt) AS DATE) AS month, CAST(sum(total_quantity) AS DOUBLE) / count(*) AS ms
         FROM psd GROUP BY 1, 2),
pd AS (SELECT b.*, CAST(date_trunc('month', b.dt) AS DATE) AS month, p.category_id,
              CASE WHEN ms.ms > 0 THEN b.closing_stock::DOUBLE / ms.ms ELSE 999999.0 END AS days
       FROM balance b LEFT JOIN ms ON b.product_id = ms.product_id AND CAST(date_trunc('month', b.dt) AS DATE) = ms.month
       LEFT JOIN products p ON b.product_id = p.product_id),
g AS (SELECT month, category_id, avg(days) AS avg_days, avg(CASE WHEN days > 0 THEN 30.0 / days ELSE 0.0 END) AS avg_rate,
             avg({_TURNOVER_SCORE.format(d='days')}) AS avg_eff,
             count(*) FILTER (WHERE closing_stock <= safety_stock) AS low_stock_days,
             count(*) FILTER (WHERE closing_stock >= max_stock) AS overstock_days
      FROM pd GROUP BY 1, 2)
SELECT g.month, g.category_id, {_round('g.avg_days', 2)} AS avg_turnover_days, {_round('g.avg_rate', 4)} AS avg_turnover_rate,
       {_round('g.avg_eff', 2)} AS avg_efficiency, g.low_stock_days, g.overstock_days,
       {_round('CASE WHEN p.avg_rate IS NULL OR p.avg_rate = 0 THEN 0.0 ELSE (g.avg_rate - p.avg_rate) / p.avg_rate END', 4)} AS mom_rate
FROM g LEFT JOIN g p ON g.category_id IS NOT DISTINCT FROM p.category_id AND p.month = g.month - INTERVAL 1 MONTH"""

OPERATIONS_OVERALL_DAILY = _with(DIM_USER_CTE, DIM_PRODUCT_CTE, DIM_SUPPLIER_CTE, FACT_ORDER_CTE, FOL_CTE, UBD_CTE, SPD_CTE,
                                 PSD_CTE, BALANCE_CTE, IHD_CTE, ORDER_SUMMARY_CTE) + f"""
, u AS (SELECT dt, count(DISTINCT user_id) AS total_users, sum(total_amount) AS sales,
               CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_amt FROM ubd GROUP BY dt),
o AS (SELECT dt, count(*) FILTER (WHERE is_promotion)::DOUBLE / count(*) AS promo FROM order_summary GROUP BY dt),
s AS (SELECT dt, count(*) FILTER (WHERE stock_status = 'normal')::DOUBLE / count(*) AS normal,
             CAST(sum(CAST(stock_health_score AS DECIMAL(38,12))) AS DOUBLE) / count(stock_health_score) AS health
      FROM ihd GROUP BY dt),
p AS (SELECT dt, CAST(sum(CAST(supplier_score AS DECIMAL(38,12))) AS DOUBLE) / count(supplier_score) AS score
      FROM spd GROUP BY dt)
SELECT u.dt, u.total_users, {_round('u.sales::DOUBLE', 2)} AS total_sales, {_round('u.avg_amt', 2)} AS avg_customer_value,
       {_round('o.promo', 4)} AS promotion_order_rate, {_round('s.normal', 4)} AS normal_stock_rate,
       {_round('s.health', 2)} AS avg_stock_health, {_round('p.score', 2)} AS avg_supplier_score
FROM u JOIN o ON u.dt = o.dt JOIN s ON u.dt = s.dt JOIN p ON u.dt = p.dt"""

OPERATIONS_TREND_MONTHLY = _with(ORDER_SUMMARY_CTE) + f"""
, m AS (SELECT CAST(date_trunc('month', dt) AS DATE) AS month, sum(order_amount)::DOUBLE AS sales, count(DISTINCT user_id) AS total_users,
               count(DISTINCT order_id) AS total_orders, CAST(sum(order_amount) AS DOUBLE) / count(order_amount) AS avg_amt
        FROM order_summary WHERE CAST(date_trunc('month', dt) AS DATE) <= DATE '2023-12-01' GROUP BY 1)
SELECT m.month, {_round('m.sales', 2)} AS total_sales, m.total_users, m.total_orders, {_round('m.avg_amt', 2)} AS avg_order_amount,
       {_round('CASE WHEN p1.sales IS NULL OR p1.sales = 0 THEN 0.0 ELSE (m.sales - p1.sales) / p1.sales END', 4)} AS sales_mom_rate,
       {_round('CASE WHEN p1.total_users IS NULL OR p1.total_users = 0 THEN 0.0 ELSE (m.total_users - p1.total_users)::DOUBLE / p1.total_users END', 4)} AS user_mom_rate,
       {_round('CASE WHEN p12.sales IS NULL OR p12.sales = 0 THEN 0.0 ELSE (m.sales - p12.sales) / p12.sales END', 4)} AS sales_yoy_rate,
       {_round('CASE WHEN p12.total_users IS NULL OR p12.total_users = 0 THEN 0.0 ELSE (m.total_users - p12.total_users)::DOUBLE / p12.total_users END', 4)} AS user_yoy_rate
FROM m LEFT JOIN m p1 ON p1.month = m.month - INTERVAL 1 MONTH LEFT JOIN m p12 ON p12.month = m.month - INTERVAL 12 MONTH"""

PRODUCT_PRICE_TIERS = """
SELECT product_id, price,
       CASE WHEN price >= 1000 THEN 'luxury' WHEN price >= 200 THEN 'premium' WHEN price >= 50 THEN 'mid'
            WHEN price >= 0 THEN 'budget' END AS price_segment
FROM products"""

FLATTEN_CATEGORY_TREE = """
WITH RECURSIVE nodes AS (
  SELECT c.category_id, c.category_name, c.season_type,
         CASE WHEN p.category_id IS NOT NULL THEN c.parent_id END AS parent
  FROM product_categories c LEFT JOIN product_categories p ON c.parent_id = p.category_id),
walk(category_id, cur, path, depth, top) AS (
  SELECT category_id, parent, category_name, 1, category_id FROM nodes
  UNION ALL
  SELECT w.category_id, n.parent, n.category_name || ' > ' || w.path, w.depth + 1, n.category_id
  FROM walk w JOIN nodes n ON w.cur = n.category_id
  WHERE w.depth <= (SELECT count(*) FROM nodes)),
done AS (SELECT category_id, top AS root_id, CAST(depth AS INTEGER) AS depth, path FROM walk WHERE cur IS NULL)
SELECT n.category_id, d.root_id, d.depth, d.path,
       NOT EXISTS (SELECT 1 FROM product_categories k WHERE k.parent_id = n.category_id) AS is_leaf,
       r.season_type AS root_season
FROM nodes n LEFT JOIN done d ON n.category_id = d.category_id LEFT JOIN nodes r ON d.root_id = r.category_id"""

QUERIES = {
    "dim_user": DIM_USER, "dim_product": DIM_PRODUCT, "dim_supplier": DIM_SUPPLIER, "dim_category": DIM_CATEGORY,
    "fact_order": FACT_ORDER, "fact_order_line": FACT_ORDER_LINE, "fact_stock_movement": FACT_STOCK_MOVEMENT,
    "fact_price_change": FACT_PRICE_CHANGE, "fact_promotion": FACT_PROMOTION, "fact_payment": FACT_PAYMENT,
    "fact_refund": FACT_REFUND, "purchase_lines": PURCHASE_LINES, "supplier_purchases": SUPPLIER_PURCHASES,
    "product_sales_daily": PRODUCT_SALES_DAILY, "user_behavior_daily": USER_BEHAVIOR_DAILY,
    "supplier_performance_daily": SUPPLIER_PERFORMANCE_DAILY, "promotion_effect_daily": PROMOTION_EFFECT_DAILY,
    "order_summary": ORDER_SUMMARY, "stock_daily_balance": STOCK_DAILY_BALANCE,
    "promotion_customers_daily": PROMOTION_CUSTOMERS_DAILY, "inventory_turnover_summary": INVENTORY_TURNOVER_SUMMARY,
    "category_turnover": CATEGORY_TURNOVER, "user_lifetime_stats": USER_LIFETIME_STATS,
    "product_lifetime_stats": PRODUCT_LIFETIME_STATS, "user_value_mart": USER_VALUE_MART,
    "promo_sensitivity_mart": PROMO_SENSITIVITY_MART, "user_spend_trend": USER_SPEND_TREND,
    "hot_product_rank": HOT_PRODUCT_RANK, "category_sales_mart": CATEGORY_SALES_MART,
    "supplier_score_rank": SUPPLIER_SCORE_RANK, "supplier_delivery_monthly": SUPPLIER_DELIVERY_MONTHLY,
    "promotion_effect_rank": PROMOTION_EFFECT_RANK, "promotion_customer_mart": PROMOTION_CUSTOMER_MART,
    "inventory_health_daily": INVENTORY_HEALTH_DAILY, "inventory_turnover_monthly": INVENTORY_TURNOVER_MONTHLY,
    "operations_overall_daily": OPERATIONS_OVERALL_DAILY, "operations_trend_monthly": OPERATIONS_TREND_MONTHLY,
    "product_price_tiers": PRODUCT_PRICE_TIERS, "flatten_category_tree": FLATTEN_CATEGORY_TREE,
}
