"""Reference SQL for the marketplace jobs (DuckDB dialect, raw tables as views under their names)."""

from leaklens.plans.sqlkit import cents, dmean, rdiv

STG_ORDERS = """stg_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp AS order_purchase_ts,
    order_approved_at AS order_approved_ts, order_delivered_carrier_date AS order_delivered_carrier_ts,
    order_delivered_customer_date AS order_delivered_customer_ts,
    order_estimated_delivery_date AS order_estimated_delivery,
    CAST(order_purchase_timestamp AS DATE) AS purchase_date,
    CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))
      AS INTEGER) AS delivery_delay_days,
    order_delivered_customer_date > order_estimated_delivery_date AS is_late,
    CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))
      AS INTEGER) AS days_to_deliver
  FROM shop_orders
  WHERE order_status IS NOT NULL
    AND NOT (lower(rtrim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL)
    AND NOT coalesce(order_delivered_customer_date < order_purchase_timestamp, false)
)"""

STG_ITEMS = """stg_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    CAST(price + freight_value AS DECIMAL(11,2)) AS item_total
  FROM shop_order_items
  WHERE price >= 0 AND freight_value >= 0 AND order_id IN (SELECT order_id FROM stg_orders)
)"""

STG_PAYMENTS = """stg_payments AS (
  SELECT order_id, first(payment_type ORDER BY s DESC, payment_type ASC) AS primary_payment_type,
    CAST(sum(s) AS DECIMAL(20,2)) AS payment_total, CAST(max(inst) AS INTEGER) AS payment_installments,
    CAST(count(*) AS INTEGER) AS payment_method_count
  FROM (SELECT order_id, payment_type, sum(payment_value) AS s, max(payment_installments) AS inst
        FROM shop_payments WHERE payment_value > 0 AND order_id IN (SELECT order_id FROM stg_orders)
        GROUP BY 1, 2)
  GROUP BY 1
)"""

STG_REVIEWS = """stg_reviews AS (
  SELECT order_id, review_id, CAST(review_score AS TINYINT) AS review_score,
    CAST(review_creation_date AS DATE) AS review_creation_date, review_answer_timestamp AS review_answer_ts,
    review_comment_message IS NOT NULL AND trim(review_comment_message, ' ') <> '' AS has_comment,
    review_score <= 2 AS is_negative, review_score >= 4 AS is_positive
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
          coalesce(review_answer_timestamp, review_creation_date) DESC, review_id DESC, review_score DESC,
          review_comment_message DESC NULLS LAST) AS rn
        FROM shop_reviews WHERE review_score BETWEEN 1 AND 5 AND order_id IN (SELECT order_id FROM stg_orders))
  WHERE rn = 1
)"""


def _place(p: str) -> str:
    return (f"lpad({p}_zip_code_prefix, 5, '0') AS {p}_zip_prefix, lower(trim({p}_city, ' ')) AS {p}_city, "
            f"upper(trim({p}_state, ' ')) AS {p}_state")


STG_CUSTOMERS = f"""stg_customers AS (
  SELECT customer_id, customer_unique_id, {_place('customer')} FROM shop_customers
  WHERE customer_state IS NOT NULL AND length(trim(customer_state, ' ')) = 2
)"""

STG_SELLERS = f"""stg_sellers AS (
  SELECT seller_id, {_place('seller')} FROM shop_sellers
  WHERE seller_state IS NOT NULL AND length(trim(seller_state, ' ')) = 2
)"""

STG_PRODUCTS = """stg_products AS (
  SELECT product_id, product_category_name AS category_pt, t.en AS category_en,
    product_name_lenght AS name_length, product_description_lenght AS description_length,
    product_photos_qty AS photo_count, product_weight_g AS weight_g, product_length_cm AS length_cm,
    product_height_cm AS height_cm, product_width_cm AS width_cm
  FROM shop_products p
  LEFT JOIN (SELECT lower(strip_accents(rtrim(product_category_name))) AS k, min(product_category_name_english) AS en
             FROM category_names GROUP BY 1) t
    ON t.k = lower(strip_accents(rtrim(p.product_category_name)))
  WHERE product_category_name IS NOT NULL
)"""

STAGED = ", ".join([STG_ORDERS, STG_ITEMS, STG_PAYMENTS, STG_REVIEWS, STG_CUSTOMERS, STG_SELLERS, STG_PRODUCTS])

CLEAN_ORDERS = f"WITH {STAGED} SELECT * FROM stg_orders"
CLEAN_ORDER_ITEMS = f"WITH {STAGED} SELECT * FROM stg_items"
CONSOLIDATE_PAYMENTS = f"WITH {STAGED} SELECT * FROM stg_payments"
LATEST_REVIEWS = f"WITH {STAGED} SELECT * FROM stg_reviews"
CLEAN_CUSTOMERS = f"WITH {STAGED} SELECT * FROM stg_customers"
CLEAN_SELLERS = f"WITH {STAGED} SELECT * FROM stg_sellers"
CLEAN_PRODUCTS = f"WITH {STAGED} SELECT * FROM stg_products"

RAW_LOAD_COUNTS = """
SELECT 'shop_orders' AS tbl, CAST(count(*) AS BIGINT) AS rows_n FROM shop_orders
UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
UNION ALL SELECT 'shop_payments', count(*) FROM shop_payments
UNION ALL SELECT 'shop_reviews', count(*) FROM shop_reviews
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'shop_sellers', count(*) FROM shop_sellers
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'category_names', count(*) FROM category_names"""


def _recon(tbl: str, raw: str, stg: str) -> str:
    return (f"SELECT '{tbl}' AS tbl, (SELECT count(*) FROM {raw}) AS r, (SELECT count(*) FROM {stg}) AS s")


STAGING_BUILD = f"""WITH {STAGED}, c AS (
  {_recon('orders', 'shop_orders', 'stg_orders')} UNION ALL {_recon('order_items', 'shop_order_items', 'stg_items')}
  UNION ALL {_recon('payments', 'shop_payments', 'stg_payments')}
  UNION ALL {_recon('reviews', 'shop_reviews', 'stg_reviews')}
  UNION ALL {_recon('customers', 'shop_customers', 'stg_customers')}
  UNION ALL {_recon('sellers', 'shop_sellers', 'stg_sellers')}
  UNION ALL {_recon('products', 'shop_products', 'stg_products')})
SELECT tbl, CAST(r AS BIGINT) AS raw_rows, CAST(s AS BIGINT) AS staged_rows, CAST(r - s AS BIGINT) AS dropped_rows,
  CAST({rdiv('s * 100', 'r', 2)} AS DECIMAL(7,2)) AS retention_pct FROM c"""

_DELIVERED = "lower(rtrim(o.order_status)) = 'delivered'"

SELLER_GRAIN = f"""grain AS (
  SELECT i.seller_id, i.order_id, sum(i.item_total) AS order_value, any_value(o.is_late) AS is_late,
    any_value(r.review_score) AS review_score, any_value(r.is_negative) AS is_negative
  FROM stg_orders o JOIN stg_items i ON i.order_id = o.order_id LEFT JOIN stg_reviews r ON r.order_id = o.order_id
  WHERE {_DELIVERED} GROUP BY 1, 2
)"""

SELLER_LEAK_REPORT = f"""WITH {STAGED}, {SELLER_GRAIN},
per AS (
  SELECT seller_id, count(*) AS total_orders, count(*) FILTER (WHERE coalesce(is_late, false)) AS late_orders,
    CAST({rdiv('sum(review_score)', 'count(review_score)', 2)} AS DECIMAL(3,2)) AS avg_review_score,
    count(*) FILTER (WHERE coalesce(is_negative, false)) AS negative_review_count,
    CAST({rdiv(f"sum({cents('order_value')})", 'count(*) * 100', 2)} AS DECIMAL(12,2)) AS avg_order_value,
    CAST(sum(order_value) AS DECIMAL(16,2)) AS gmv
  FROM grain GROUP BY 1 HAVING count(*) >= 50),
scored AS (
  SELECT *, CAST({rdiv('late_orders', 'total_orders', 4)} AS DECIMAL(10,4)) AS late_rate,
    CAST({rdiv('negative_review_count', 'total_orders', 4)} AS DECIMAL(10,4)) AS negative_review_rate FROM per),
leak AS (SELECT *, late_orders * avg_order_value * negative_review_rate AS raw_leak FROM scored)
SELECT CAST(row_number() OVER (ORDER BY raw_leak DESC, l.seller_id) AS INTEGER) AS leak_rank, l.seller_id,
  s.seller_state, CAST(total_orders AS BIGINT), CAST(late_orders AS BIGINT), late_rate, avg_review_score,
  CAST(negative_review_count AS BIGINT), negative_review_rate, avg_order_value, gmv,
  CAST(round(raw_leak, 2) AS DECIMAL(18,2)) AS est_leak_usd
FROM leak l LEFT JOIN stg_sellers s ON s.seller_id = l.seller_id
ORDER BY raw_leak DESC, l.seller_id LIMIT 20"""

SELLER_REPEAT_LOSS = f"""WITH {STAGED},
ov AS (SELECT order_id, sum(item_total) AS order_value FROM stg_items GROUP BY 1),
person AS (SELECT c.customer_unique_id, count(DISTINCT o.order_id) > 1 AS is_repeat
           FROM stg_orders o JOIN stg_customers c ON c.customer_id = o.customer_id GROUP BY 1),
d AS (
  SELECT o.order_id, o.is_late, ov.order_value, c.customer_unique_id, p.is_repeat, r.review_score, r.is_negative
  FROM stg_orders o JOIN ov ON ov.order_id = o.order_id
  LEFT JOIN stg_customers c ON c.customer_id = o.customer_id
  LEFT JOIN person p ON p.customer_unique_id = c.customer_unique_id
  LEFT JOIN stg_reviews r ON r.order_id = o.order_id
  WHERE {_DELIVERED}),
g AS (SELECT DISTINCT i.seller_id, d.* FROM (SELECT DISTINCT order_id, seller_id FROM stg_items) i
      JOIN d ON d.order_id = i.order_id),
per AS (
  SELECT seller_id, count(*) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
    count(*) FILTER (WHERE coalesce(is_late, false)) AS late_orders,
    count(*) FILTER (WHERE is_late = false) AS ontime_orders,
    CAST({rdiv('sum(review_score)', 'count(review_score)', 2)} AS DECIMAL(3,2)) AS avg_review_score,
    count(*) FILTER (WHERE coalesce(is_negative, false)) AS negative_n, count(review_score) AS reviewed_n,
    count(*) FILTER (WHERE coalesce(is_late, false) AND coalesce(is_repeat, false)) AS late_repeat,
    count(*) FILTER (WHERE is_late = false AND coalesce(is_repeat, false)) AS ontime_repeat,
    CAST(sum(order_value) AS DECIMAL(16,2)) AS gmv,
    CAST({rdiv(f"sum({cents('order_value')})", 'count(*) * 100', 2)} AS DECIMAL(12,2)) AS avg_order_value
  FROM g GROUP BY 1 HAVING count(*) >= 50),
rates AS (
  SELECT *, CAST({rdiv('late_orders', 'total_orders', 4)} AS DECIMAL(10,4)) AS late_rate,
    CAST({rdiv('negative_n', 'reviewed_n', 4)} AS DECIMAL(10,4)) AS negative_review_rate,
    CAST({rdiv('late_repeat', 'late_orders', 4)} AS DECIMAL(10,4)) AS late_customer_repeat_rate,
    CAST({rdiv('ontime_repeat', 'ontime_orders', 4)} AS DECIMAL(10,4)) AS ontime_customer_repeat_rate FROM per),
est AS (SELECT *, CAST(greatest(late_orders * avg_order_value
          * coalesce(ontime_customer_repeat_rate - late_customer_repeat_rate, 0), 0) AS DECIMAL(24,6)) AS est_lost_revenue
        FROM rates),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY est_lost_revenue DESC) AS INTEGER) AS leak_rank,
  CAST(ntile(4) OVER (ORDER BY est_lost_revenue DESC, seller_id) AS INTEGER) AS leak_quartile FROM est)
SELECT r.seller_id, s.seller_state, CAST(total_orders AS BIGINT), CAST(unique_customers AS BIGINT),
  CAST(late_orders AS BIGINT), late_rate, avg_review_score, negative_review_rate, late_customer_repeat_rate,
  ontime_customer_repeat_rate, gmv, est_lost_revenue, leak_rank, leak_quartile
FROM ranked r LEFT JOIN stg_sellers s ON s.seller_id = r.seller_id
ORDER BY est_lost_revenue DESC, r.seller_id LIMIT 25"""

STATE_SUMMARY = f"""WITH {STAGED}
SELECT s.seller_state, CAST(count(DISTINCT s.seller_id) AS BIGINT) AS seller_count,
  CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count, CAST(sum(i.item_total) AS DECIMAL(14,2)) AS gmv,
  CAST(count(*) FILTER (WHERE o.is_late) AS BIGINT) AS late_items,
  CAST({rdiv('count(*) FILTER (WHERE o.is_late)', 'count(DISTINCT o.order_id)', 4)} AS DECIMAL(10,4)) AS late_rate,
  CAST({rdiv('sum(r.review_score)', 'count(r.review_score)', 2)} AS DECIMAL(3,2)) AS avg_review_score
FROM stg_orders o JOIN stg_items i ON i.order_id = o.order_id JOIN stg_sellers s ON s.seller_id = i.seller_id
LEFT JOIN stg_reviews r ON r.order_id = o.order_id
WHERE {_DELIVERED} GROUP BY 1"""


def _cohort_cells(horizon: int, min_size: int | None) -> str:
    size_filter = f"WHERE cohort_size >= {min_size}" if min_size is not None else ""
    return f"""act AS (SELECT DISTINCT c.customer_unique_id, date_trunc('month', o.order_purchase_ts) AS m
  FROM stg_orders o JOIN stg_customers c ON c.customer_id = o.customer_id),
firsts AS (SELECT customer_unique_id, min(m) AS cohort_month FROM act GROUP BY 1),
cells AS (SELECT CAST(f.cohort_month AS DATE) AS cohort_month,
    CAST(date_diff('month', f.cohort_month, a.m) AS INTEGER) AS months_since_first,
    count(*) AS active_customers
  FROM act a JOIN firsts f USING (customer_unique_id) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, active_customers AS cohort_size FROM cells WHERE months_since_first = 0),
kept AS (SELECT c.*, s.cohort_size FROM cells c JOIN sizes s USING (cohort_month)
  {size_filter.replace('WHERE', 'WHERE months_since_first BETWEEN 0 AND ' + str(horizon) + ' AND') if size_filter
   else 'WHERE months_since_first BETWEEN 0 AND ' + str(horizon)})"""


def cohort_retention(horizon: int = 6, min_size: int | None = 100) -> str:
    return f"""WITH {STAGED}, {_cohort_cells(horizon, min_size)}
SELECT cohort_month, CAST(cohort_size AS BIGINT) AS cohort_size, months_since_first,
  CAST(active_customers AS BIGINT) AS active_customers,
  CAST({rdiv('active_customers', 'cohort_size', 4)} AS DECIMAL(10,4)) AS retention_rate FROM kept"""


COHORT_RETENTION_REPORT = cohort_retention(6, 100)

COHORT_MATRIX = f"""WITH {STAGED}, {_cohort_cells(6, 100)}
SELECT cohort_month, CAST(cohort_size AS BIGINT) AS cohort_size,
  {", ".join(f"CAST({rdiv(f'coalesce(sum(active_customers) FILTER (WHERE months_since_first = {k}), 0) * 100', 'cohort_size', 1)} AS DECIMAL(5,1)) AS m{k}" for k in range(7))}
FROM kept GROUP BY cohort_month, cohort_size"""

_JOINED = """joined AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.purchase_date, o.is_late, i.seller_id, i.item_total,
    r.review_score, r.is_negative
  FROM stg_orders o LEFT JOIN stg_items i ON i.order_id = o.order_id LEFT JOIN stg_reviews r ON r.order_id = o.order_id
)"""


def _summary_cols(null_when_empty: bool) -> str:
    gmv = "sum(item_total)" if null_when_empty else "coalesce(sum(item_total), 0)"
    late = ("CASE WHEN count(is_late) > 0 THEN count(*) FILTER (WHERE is_late) END" if null_when_empty
            else "count(*) FILTER (WHERE is_late)")
    return f"""CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customer_count,
  CAST({gmv} AS DECIMAL(14,2)) AS gmv,
  CAST({rdiv(cents(gmv), 'count(DISTINCT order_id) * 100', 2)} AS DECIMAL(10,2)) AS avg_order_value,
  CAST(count(*) FILTER (WHERE lower(rtrim(order_status)) = 'delivered') AS BIGINT) AS delivered_count,
  CAST({late} AS BIGINT) AS late_count,
  CAST({rdiv(late, "count(*) FILTER (WHERE lower(rtrim(order_status)) = 'delivered')", 4)} AS DECIMAL(5,4)) AS late_rate,
  CAST({rdiv('sum(review_score)', 'count(review_score)', 2)} AS DECIMAL(3,2)) AS avg_review_score"""


ORDER_DAILY_KPI = f"""WITH {STAGED}, {_JOINED}
SELECT purchase_date, dayname(purchase_date) AS weekday, {_summary_cols(True)}
FROM joined GROUP BY purchase_date"""

SUMMARY_MART_ROWS = f"""WITH {STAGED}, {_JOINED}
SELECT purchase_date AS partition_date, {_summary_cols(False)}
FROM joined WHERE purchase_date BETWEEN DATE '2017-01-01' AND DATE '2018-11-30' GROUP BY purchase_date"""

SELLER_MART_ROWS = f"""WITH {STAGED}
SELECT o.purchase_date AS partition_date, i.seller_id, s.seller_state,
  CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS item_count,
  CAST(sum(i.item_total) AS DECIMAL(14,2)) AS gmv,
  CAST({rdiv(cents('sum(i.item_total)'), 'count(DISTINCT o.order_id) * 100', 2)} AS DECIMAL(10,2)) AS avg_order_value,
  CAST(count(*) FILTER (WHERE {_DELIVERED}) AS BIGINT) AS delivered_count,
  CAST(count(*) FILTER (WHERE o.is_late) AS BIGINT) AS late_count,
  CAST({rdiv('count(*) FILTER (WHERE o.is_late)', f'count(*) FILTER (WHERE {_DELIVERED})', 4)} AS DECIMAL(5,4)) AS late_rate,
  CAST({rdiv('sum(r.review_score)', 'count(r.review_score)', 2)} AS DECIMAL(3,2)) AS avg_review_score,
  CAST(count(*) FILTER (WHERE r.is_negative) AS BIGINT) AS negative_review_count
FROM stg_orders o JOIN stg_items i ON i.order_id = o.order_id LEFT JOIN stg_sellers s ON s.seller_id = i.seller_id
LEFT JOIN stg_reviews r ON r.order_id = o.order_id
WHERE o.purchase_date BETWEEN DATE '2017-01-01' AND DATE '2018-11-30'
GROUP BY 1, 2, 3"""

MART_BACKFILL_STATUS = f"""WITH {STAGED},
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2017-01-01', DATE '2018-12-01', INTERVAL 1 DAY) t(d)),
sc AS (SELECT o.purchase_date AS d, count(*) AS n FROM (
         SELECT DISTINCT o.purchase_date, i.seller_id, s.seller_state
         FROM stg_orders o JOIN stg_items i ON i.order_id = o.order_id
         LEFT JOIN stg_sellers s ON s.seller_id = i.seller_id) o GROUP BY 1),
mc AS (SELECT purchase_date AS d, count(DISTINCT purchase_date) AS n FROM stg_orders GROUP BY 1)
SELECT 'mart_olist_daily_seller' AS asset_name, strftime(days.d, '%Y-%m-%d') AS partition_key,
  'success' AS final_status, CAST(coalesce(sc.n, 0) AS BIGINT) AS rows_written FROM days LEFT JOIN sc USING (d)
UNION ALL
SELECT 'mart_olist_daily_summary', strftime(days.d, '%Y-%m-%d'), 'success', CAST(coalesce(mc.n, 0) AS BIGINT)
FROM days LEFT JOIN mc USING (d)"""

CATEGORY_LEAK_FUNNEL = f"""WITH {STAGED},
bought AS (SELECT o.order_id, o.order_purchase_ts AS ts, c.customer_unique_id AS person
           FROM stg_orders o LEFT JOIN stg_customers c USING (customer_id)),
flags AS (
  SELECT o.order_id, coalesce(o.is_late, false) AS late, coalesce(o.is_late AND r.is_negative, false) AS bad,
    b.person IS NOT NULL AND NOT EXISTS (FROM bought n WHERE n.person = b.person AND n.ts > b.ts) AS gone
  FROM stg_orders o JOIN bought b USING (order_id) LEFT JOIN stg_reviews r USING (order_id) WHERE {_DELIVERED})
SELECT category_en, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE late) AS late_orders,
  count(DISTINCT order_id) FILTER (WHERE bad) AS late_negative_orders,
  count(DISTINCT order_id) FILTER (WHERE bad AND gone) AS lost_orders, CAST(sum(item_total) AS DECIMAL(16,2)) AS gmv,
  CAST(coalesce(sum(item_total) FILTER (WHERE bad AND gone), 0) AS DECIMAL(16,2)) AS lost_gmv
FROM stg_items JOIN flags USING (order_id) LEFT JOIN stg_products USING (product_id) GROUP BY category_en"""

FIRST_DELIVERY_RETENTION = f"""WITH {STAGED},
bought AS (SELECT customer_unique_id AS person, order_id, order_purchase_ts AS ts, is_late,
             date_trunc('month', order_purchase_ts) AS month
           FROM stg_orders JOIN stg_customers USING (customer_id)),
firsts AS (FROM bought QUALIFY row_number() OVER (PARTITION BY person ORDER BY ts, order_id) = 1),
cells AS (
  SELECT CASE is_late WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'undelivered' END AS first_delivery,
    CAST(k AS INTEGER) AS months_since_first,
    EXISTS (FROM bought b WHERE b.person IS NOT DISTINCT FROM f.person
            AND b.month = f.month + to_months(CAST(k AS INTEGER))) AS active
  FROM firsts f, range(7) t(k) WHERE f.month + to_months(CAST(k AS INTEGER)) <= (SELECT max(month) FROM bought))
SELECT first_delivery, months_since_first, count(*) AS people, count(*) FILTER (WHERE active) AS active,
  CAST({rdiv('count(*) FILTER (WHERE active)', 'count(*)', 4)} AS DECIMAL(10,4)) AS retention_rate
FROM cells GROUP BY 1, 2"""

DELAY_REVIEW_CURVE = f"""WITH {STAGED},
r AS (SELECT o.delivery_delay_days AS delay, review_score AS score, is_negative
      FROM stg_orders o JOIN stg_reviews USING (order_id) WHERE {_DELIVERED}),
fit AS (SELECT corr(score, delay) AS c, regr_slope(score, delay) AS slope FROM r)
SELECT delay AS delivery_delay_days, count(*) AS orders,
  CAST({rdiv('sum(score)', 'count(*)', 2)} AS DECIMAL(3,2)) AS avg_review_score,
  CAST({rdiv('count(*) FILTER (WHERE is_negative)', 'count(*)', 4)} AS DECIMAL(5,4)) AS negative_rate,
  any_value(c) AS correlation, any_value(slope) AS score_per_day
FROM r, fit GROUP BY delay"""
