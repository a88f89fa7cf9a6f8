"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each constant is one self-contained query over the raw source tables,
registered as views under their own names.  The tests run them in DuckDB and
compare with the Spark jobs.  Arrival order is ``row_number() OVER ()`` over
a plain scan, which follows file order there.
"""

from __future__ import annotations

from starmart.schemas import MISSING_TOKENS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"


def _nt(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END"


def _hyphenate(h: str) -> str:
    return (f"substr({h},1,8)||'-'||substr({h},9,4)||'-'||substr({h},13,4)||'-'||"
            f"substr({h},17,4)||'-'||substr({h},21,12)")


def _canon(col: str) -> str:
    h = f"lower(replace(regexp_replace(regexp_replace({col}, '(?i)^urn:uuid:', ''), '^\\{{(.*)\\}}$', '\\1'), '-', ''))"
    return f"CASE WHEN regexp_full_match({h}, '[0-9a-f]{{32}}') THEN {_hyphenate(h)} END"


def _key(table: str, col: str) -> str:
    h = f"md5('{table}|' || coalesce('v:' || CAST({col} AS VARCHAR), 'null'))"
    return _hyphenate(h)


_TS = "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def _parse_ts(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_TS}) THEN try_cast({col} AS TIMESTAMP) END"


# Cleaned sources with their arrival position.
SOURCES_CTE = f"""
h AS (SELECT {_nt('order_id')} AS order_id, {_nt('customer_id')} AS customer_id,
             {_nt('order_status')} AS order_status,
             {_nt('order_purchase_timestamp')} AS order_purchase_timestamp,
             {_nt('order_approved_at')} AS order_approved_at,
             {_nt('order_delivered_customer_date')} AS order_delivered_customer_date,
             {_nt('order_estimated_delivery_date')} AS order_estimated_delivery_date,
             row_number() OVER () AS pos FROM order_headers),
l AS (SELECT {_nt('order_id')} AS order_id, order_item_id, {_nt('product_id')} AS product_id,
             {_nt('seller_id')} AS seller_id, price, freight_value,
             row_number() OVER () AS pos FROM order_lines),
p AS (SELECT {_nt('order_id')} AS order_id, payment_sequential, {_nt('payment_type')} AS payment_type,
             payment_installments, payment_value, row_number() OVER () AS pos FROM order_payments),
c AS (SELECT {_nt('customer_id')} AS customer_id, {_nt('customer_unique_id')} AS customer_unique_id,
             {_nt('customer_city')} AS customer_city, {_nt('customer_state')} AS customer_state,
             row_number() OVER () AS pos FROM shop_customers),
pr AS (SELECT {_nt('product_id')} AS product_id, {_nt('product_category_name')} AS product_category_name,
              row_number() OVER () AS pos FROM catalog_products),
r AS (SELECT _id, {_nt('order_id')} AS order_id, {_nt('review_score')} AS review_score,
             row_number() OVER () AS pos FROM order_reviews)"""

ENRICHED_CTE = f"""WITH {SOURCES_CTE},
hf AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1),
lm AS (SELECT order_id, max(order_item_id) AS n FROM l GROUP BY order_id),
lf AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1),
pl AS (SELECT order_id, string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS label
       FROM p GROUP BY order_id),
pf AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1),
rf AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1),
cf AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1),
prf AS (SELECT * FROM pr QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1),
e AS (
  SELECT hf.order_id, hf.customer_id, hf.order_status,
         {_parse_ts('hf.order_purchase_timestamp')} AS order_datetime,
         lm.n AS number_of_items, lf.product_id, lf.price AS product_price, lf.freight_value,
         CAST(lm.n * (lf.price + lf.freight_value) AS DECIMAL(10,2)) AS payment_value,
         coalesce(pl.label, 'Not defined') AS payment_method,
         coalesce(pf.payment_installments, -1) AS installments,
         coalesce(cf.customer_city, 'Not informed') AS customer_city,
         coalesce(cf.customer_state, 'Not informed') AS customer_state,
         coalesce(CAST(trunc(try_cast(rf.review_score AS DECIMAL(38,10))) AS INTEGER), -1) AS score
  FROM hf
  LEFT JOIN lm ON lm.order_id = hf.order_id
  LEFT JOIN lf ON lf.order_id = hf.order_id
  LEFT JOIN pl ON pl.order_id = hf.order_id
  LEFT JOIN pf ON pf.order_id = hf.order_id
  LEFT JOIN rf ON rf.order_id = hf.order_id
  LEFT JOIN cf ON cf.customer_id = hf.customer_id),
dp AS (SELECT {_canon('product_id')} AS product_id,
              coalesce(product_category_name, 'Not informed') AS product_category FROM prf),
dt AS (SELECT DISTINCT order_datetime FROM e),
f AS (
  SELECT e.*, {_canon('e.product_id')} AS order_product_id, dt.order_datetime IS NOT NULL AS _t,
         year(e.order_datetime) AS order_year, quarter(e.order_datetime) AS order_trimester
  FROM e LEFT JOIN dt ON e.order_datetime = dt.order_datetime),
fp AS (SELECT f.*, dp.product_category FROM f LEFT JOIN dp ON dp.product_id = f.order_product_id)
"""

_MEASURES = """count(*) AS order_count, CAST(sum(payment_value) AS DECIMAL(20,2)) AS revenue,
       CAST(avg(CASE WHEN score <> -1 THEN score END) AS DOUBLE) AS avg_score"""

ENRICHED_ORDERS = ENRICHED_CTE + "SELECT * FROM e"

DIM_ORDER_STATUS = ENRICHED_CTE + f"""
SELECT {_key('dim_order_status', 'order_status')} AS status_id, order_status
FROM (SELECT DISTINCT order_status FROM e)"""

DIM_TIME = ENRICHED_CTE + f"""
SELECT {_key('dim_time', 'order_datetime')} AS order_time_id, order_datetime,
       dayname(order_datetime) AS order_day, monthname(order_datetime) AS order_month,
       CAST(quarter(order_datetime) AS INTEGER) AS order_trimester,
       CAST(year(order_datetime) AS INTEGER) AS order_year,
       CAST(order_datetime AS DATE) AS order_date, strftime(order_datetime, '%H:%M:%S') AS order_hour
FROM (SELECT DISTINCT order_datetime FROM e)"""

DIM_CUSTOMER = ENRICHED_CTE + f"""
SELECT DISTINCT {_canon('customer_id')} AS customer_id, customer_city, customer_state FROM e"""

DIM_PRODUCT = ENRICHED_CTE + "SELECT * FROM dp"

DIM_PAYMENT_METHOD = ENRICHED_CTE + f"""
SELECT {_key('dim_payment_method', 'payment_method')} AS payment_method_id, payment_method
FROM (SELECT DISTINCT payment_method FROM e)"""

FACT_ORDER = ENRICHED_CTE + f"""
SELECT {_canon('order_id')} AS order_id, score, payment_value, product_price, freight_value,
       CAST(installments AS SMALLINT) AS installments,
       CAST(number_of_items AS SMALLINT) AS number_of_items,
       {_key('dim_time', 'order_datetime')} AS order_time_id,
       {_canon('customer_id')} AS order_customer_id,
       {_canon('product_id')} AS order_product_id,
       {_key('dim_payment_method', 'payment_method')} AS order_payment_method_id,
       {_key('dim_order_status', 'order_status')} AS order_status_id
FROM e"""

SALES_BY_CATEGORY = ENRICHED_CTE + f"""
SELECT product_category, CAST(order_year AS INTEGER) AS order_year, {_MEASURES}
FROM fp GROUP BY product_category, order_year"""

SALES_BY_PERIOD = ENRICHED_CTE + f"""
SELECT CAST(order_year AS INTEGER) AS order_year, CAST(order_trimester AS INTEGER) AS order_trimester,
       {_MEASURES}
FROM f GROUP BY order_year, order_trimester"""

SALES_BY_LOCATION = ENRICHED_CTE + f"""
SELECT customer_state, customer_city, {_MEASURES} FROM e GROUP BY customer_state, customer_city"""

SALES_BY_PAYMENT_METHOD = ENRICHED_CTE + f"""
SELECT payment_method, {_MEASURES} FROM e GROUP BY payment_method"""

SALES_BY_STATUS = ENRICHED_CTE + f"""
SELECT order_status, {_MEASURES} FROM e GROUP BY order_status"""

SALES_BY_CATEGORY_ENGLISH = ENRICHED_CTE + f"""
SELECT fp.product_category, n.product_category_name_english AS category_english, {_MEASURES}
FROM fp LEFT JOIN category_names n ON n.product_category_name = fp.product_category
GROUP BY fp.product_category, n.product_category_name_english"""

SALES_CUBE_STATE_CATEGORY_YEAR = ENRICHED_CTE + """
SELECT concat_ws(',', CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
                      CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
                      CASE WHEN grouping(order_year) = 0 THEN 'order_year' END) AS grouping,
       customer_state, product_category, CAST(order_year AS INTEGER) AS order_year,
       count(*) AS order_count, CAST(sum(payment_value) AS DECIMAL(20,2)) AS revenue
FROM fp GROUP BY CUBE (customer_state, product_category, order_year)"""

SALES_ROLLUP_STATE_CITY = ENRICHED_CTE + """
SELECT CASE grouping(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END
         AS level,
       customer_state, customer_city, count(*) AS order_count,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS revenue
FROM e GROUP BY ROLLUP (customer_state, customer_city)"""

MONTHLY_REVENUE_GROWTH = ENRICHED_CTE + """,
m AS (SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month_start, count(*) AS order_count,
             CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) AS revenue
      FROM e WHERE order_datetime IS NOT NULL GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
                       AS DATE) AS month_start FROM m),
full_m AS (SELECT months.month_start, coalesce(m.order_count, 0) AS order_count,
                  CAST(coalesce(m.revenue, 0) AS DECIMAL(20,2)) AS revenue
           FROM months LEFT JOIN m USING (month_start))
SELECT month_start, order_count, revenue,
       lag(revenue) OVER (ORDER BY month_start) AS prev_revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY month_start) <> 0
            THEN CAST((revenue - lag(revenue) OVER (ORDER BY month_start))
                      / lag(revenue) OVER (ORDER BY month_start) AS DOUBLE) END AS growth
FROM full_m"""

ORDERS_BY_WEEKDAY_HOUR = ENRICHED_CTE + """
SELECT dayname(order_datetime) AS order_day, CAST(hour(order_datetime) AS INTEGER) AS hour,
       count(*) AS order_count, CAST(sum(payment_value) AS DECIMAL(20,2)) AS revenue
FROM e WHERE order_datetime IS NOT NULL GROUP BY 1, 2"""

TOP_CATEGORIES_PER_STATE = ENRICHED_CTE + """
SELECT customer_state, CAST(rank AS INTEGER) AS rank, product_category, order_count FROM (
  SELECT customer_state, product_category, count(*) AS order_count,
         row_number() OVER (PARTITION BY customer_state ORDER BY count(*) DESC, product_category) AS rank
  FROM fp WHERE order_product_id IS NOT NULL GROUP BY customer_state, product_category)
WHERE rank <= 3"""


# Lines of existing orders, first row per (order_id, order_item_id).
_LINES = """,
lk AS (SELECT * FROM l WHERE order_id IN (SELECT order_id FROM h)
       QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY pos) = 1),
cat AS (SELECT product_id, coalesce(product_category_name, 'Not informed') AS product_category FROM prf),
person AS (SELECT customer_id, customer_unique_id FROM cf),
hd AS (SELECT order_id, customer_id,
              """ + _parse_ts('order_purchase_timestamp') + """ AS purchase_time,
              """ + _parse_ts('order_approved_at') + """ AS approved_at,
              """ + _parse_ts('order_delivered_customer_date') + """ AS delivered_at,
              """ + _parse_ts('order_estimated_delivery_date') + """ AS estimated_at FROM hf),
dpay AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential, payment_type
                                                   ORDER BY pos) = 1),
dlv AS (SELECT e.*, hd.delivered_at, hd.estimated_at,
               (epoch_us(hd.delivered_at) - epoch_us(e.order_datetime)) / 86400000000.0 AS delivery_days,
               CAST(hd.delivered_at AS DATE) > CAST(hd.estimated_at AS DATE) AS late
        FROM e JOIN hd USING (order_id)
        WHERE e.order_status = 'delivered' AND hd.delivered_at IS NOT NULL AND hd.estimated_at IS NOT NULL)
"""

DISTINCT_PAYMENTS = ENRICHED_CTE + _LINES + """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM dpay"""

STATUS_CHANGE_AUDIT = ENRICHED_CTE + _LINES + """
SELECT order_id, list(order_status ORDER BY pos)[1] AS first_status,
       list(order_status ORDER BY pos DESC)[1] AS last_status,
       count(*) AS header_rows,
       count(DISTINCT order_status) + max(CASE WHEN order_status IS NULL THEN 1 ELSE 0 END) AS distinct_statuses
FROM h GROUP BY order_id
HAVING count(DISTINCT order_status) + max(CASE WHEN order_status IS NULL THEN 1 ELSE 0 END) >= 2"""

ORDERS_WITHOUT_LINES = ENRICHED_CTE + _LINES + """
SELECT hf.order_id, hf.order_status, hf.order_purchase_timestamp,
       hf.order_id IN (SELECT order_id FROM p WHERE order_id IS NOT NULL) AS has_payment,
       hf.order_id IN (SELECT order_id FROM r WHERE order_id IS NOT NULL) AS has_review
FROM hf WHERE hf.order_id NOT IN (SELECT order_id FROM l WHERE order_id IS NOT NULL)"""

TOP_PRODUCTS_BY_REVENUE = ENRICHED_CTE + _LINES + """,
pp AS (SELECT product_id, count(*) AS units, CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM lk GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, pp.product_id,
       cat.product_category, units, revenue
FROM pp LEFT JOIN cat USING (product_id)
ORDER BY revenue DESC, product_id LIMIT 10"""

SELLER_SCORECARD = ENRICHED_CTE + _LINES + """
SELECT lk.seller_id, count(DISTINCT lk.order_id) AS orders, count(*) AS lines,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight,
       (SELECT avg(CASE WHEN e.score <> -1 THEN e.score END) FROM e
        WHERE e.order_id IN (SELECT order_id FROM lk l2 WHERE l2.seller_id = lk.seller_id)) AS avg_score
FROM lk GROUP BY lk.seller_id"""

UNSOLD_PRODUCTS = ENRICHED_CTE + _LINES + """
SELECT product_id, product_category AS category FROM cat
WHERE product_id NOT IN (SELECT product_id FROM l WHERE product_id IS NOT NULL)"""

CATEGORY_TRANSLATION_GAPS = ENRICHED_CTE + _LINES + """,
cc AS (SELECT product_category_name AS category, count(*) AS products FROM prf
       WHERE product_category_name IS NOT NULL GROUP BY 1)
SELECT category, 'untranslated' AS gap, products FROM cc
WHERE category NOT IN (SELECT product_category_name FROM category_names)
UNION ALL
SELECT product_category_name, 'unused', 0 FROM category_names
WHERE product_category_name NOT IN (SELECT category FROM cc)"""

FREIGHT_RATIO_BY_STATE_CATEGORY = ENRICHED_CTE + _LINES + """
SELECT e.customer_state, cat.product_category AS category, count(*) AS lines,
       CAST(sum(lk.freight_value) AS DECIMAL(20,2)) AS freight, CAST(sum(lk.price) AS DECIMAL(20,2)) AS price,
       CASE WHEN sum(lk.price) <> 0 THEN CAST(sum(lk.freight_value) AS DOUBLE) / CAST(sum(lk.price) AS DOUBLE) END
         AS freight_ratio
FROM lk LEFT JOIN e USING (order_id) LEFT JOIN cat ON cat.product_id = lk.product_id
GROUP BY 1, 2"""

PRODUCT_DAILY_SALES = ENRICHED_CTE + _LINES + """
SELECT lk.product_id, CAST(hd.purchase_time AS DATE) AS purchase_date, count(*) AS units,
       count(DISTINCT lk.order_id) AS orders, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
FROM lk JOIN hd USING (order_id) WHERE hd.purchase_time IS NOT NULL GROUP BY 1, 2"""

BASKET_SIZE_DISTRIBUTION = ENRICHED_CTE + _LINES + """,
dpr AS (SELECT order_id, count(DISTINCT product_id) AS n FROM lk GROUP BY 1)
SELECT number_of_items, count(*) AS orders, avg(coalesce(dpr.n, 0)) AS avg_distinct_products
FROM e LEFT JOIN dpr USING (order_id) GROUP BY 1"""

ORDER_VALUE_ANOMALIES = ENRICHED_CTE + _LINES + """,
ov AS (SELECT e.order_id, cat.product_category, e.payment_value FROM e LEFT JOIN cat USING (product_id)
       WHERE e.payment_value IS NOT NULL),
md AS (SELECT product_category, median(CAST(payment_value AS DOUBLE)) AS median FROM ov GROUP BY 1),
dv AS (SELECT ov.*, md.median, abs(CAST(payment_value AS DOUBLE) - md.median) AS dev
       FROM ov JOIN md ON md.product_category IS NOT DISTINCT FROM ov.product_category),
mad AS (SELECT product_category, median(dev) AS mad FROM dv GROUP BY 1)
SELECT dv.order_id, dv.product_category, dv.payment_value, dv.median, mad.mad,
       (CAST(dv.payment_value AS DOUBLE) - dv.median) / mad.mad AS score
FROM dv JOIN mad ON mad.product_category IS NOT DISTINCT FROM dv.product_category
WHERE mad.mad > 0 AND CAST(dv.payment_value AS DOUBLE) > dv.median + 10 * mad.mad"""

REPEAT_BUYERS = ENRICHED_CTE + _LINES + """
SELECT customer_unique_id, count(*) AS order_count, min(order_datetime) AS first_purchase,
       max(order_datetime) AS last_purchase, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value
FROM e JOIN person USING (customer_id) GROUP BY 1 HAVING count(*) >= 2"""

RFM_SEGMENTS = ENRICHED_CTE + _LINES + """,
t AS (SELECT customer_unique_id,
             CAST(date_diff('day', max(CAST(order_datetime AS DATE)), DATE '2018-10-01') AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) AS monetary
      FROM e JOIN person USING (customer_id) WHERE order_datetime IS NOT NULL GROUP BY 1)
SELECT customer_unique_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_unique_id) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_unique_id) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM t"""

COHORT_RETENTION = ENRICHED_CTE + _LINES + """,
act AS (SELECT DISTINCT person.customer_unique_id, CAST(date_trunc('month', hd.purchase_time) AS DATE) AS month
        FROM hd JOIN person USING (customer_id) WHERE hd.purchase_time IS NOT NULL),
coh AS (SELECT customer_unique_id, min(month) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month,
       CAST(date_diff('month', coh.cohort_month, act.month) AS INTEGER) AS months_since,
       count(*) AS active_buyers, sz.cohort_size, count(*) / sz.cohort_size AS retention
FROM act JOIN coh USING (customer_unique_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2, sz.cohort_size"""

BUYERS_WITH_SEVERAL_STATES = ENRICHED_CTE + _LINES + """
SELECT cf.customer_unique_id, count(DISTINCT hf.order_id) AS orders,
       list_sort(list(DISTINCT cf.customer_state) FILTER (WHERE cf.customer_state IS NOT NULL)) AS states,
       count(DISTINCT cf.customer_state) AS distinct_states
FROM hf JOIN cf USING (customer_id) GROUP BY 1 HAVING count(DISTINCT cf.customer_state) >= 2"""

DELIVERY_PERFORMANCE_BY_STATE = ENRICHED_CTE + _LINES + """
SELECT customer_state, count(*) AS delivered_orders, avg(delivery_days) AS avg_delivery_days,
       count(*) FILTER (WHERE late) AS late_orders, count(*) FILTER (WHERE late) / count(*) AS late_share
FROM dlv GROUP BY 1"""

DELIVERY_DELAY_VS_SCORE = ENRICHED_CTE + _LINES + """
SELECT CAST(least(greatest(date_diff('day', CAST(estimated_at AS DATE), CAST(delivered_at AS DATE)), -30), 30)
            AS INTEGER) AS delay_days,
       count(*) AS orders, avg(score) AS avg_score, avg(CASE WHEN score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM dlv WHERE score <> -1 GROUP BY 1"""

SELLER_DELIVERY_PERFORMANCE = ENRICHED_CTE + _LINES + """,
so AS (SELECT DISTINCT seller_id, order_id FROM lk)
SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders,
       count(*) FILTER (WHERE late) / count(*) AS late_share, avg(delivery_days) AS avg_delivery_days
FROM so JOIN dlv USING (order_id) GROUP BY 1"""

APPROVAL_LAG_BY_PAYMENT_TYPE = ENRICHED_CTE + _LINES + """,
lag AS (SELECT e.payment_method,
               (epoch_us(hd.approved_at) - epoch_us(hd.purchase_time)) / 3600000000.0 AS h
        FROM e JOIN hd USING (order_id) WHERE hd.purchase_time IS NOT NULL AND hd.approved_at IS NOT NULL)
SELECT payment_method, count(*) AS orders, avg(h) AS avg_hours, median(h) AS median_hours, max(h) AS max_hours
FROM lag GROUP BY 1"""

REVIEW_SCORE_DISTRIBUTION = ENRICHED_CTE + _LINES + """,
sc AS (SELECT cat.product_category, e.score FROM e LEFT JOIN cat USING (product_id) WHERE e.score BETWEEN 1 AND 5)
SELECT product_category, score, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS share
FROM sc GROUP BY 1, 2"""

REVIEW_RESPONSE_TIME = """
WITH r AS (SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp,
                  row_number() OVER () AS pos FROM order_reviews),
rf AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY pos) = 1),
x AS (SELECT CAST(trunc(try_cast(CASE WHEN review_score IN """ + _TOKENS + """ THEN NULL ELSE review_score END
                             AS DECIMAL(38,10))) AS INTEGER) AS score,
             (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3600000000.0 AS h
      FROM rf WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT score, count(*) AS reviews, avg(h) AS avg_hours, median(h) AS median_hours, max(h) AS max_hours
FROM x GROUP BY 1"""

REVIEW_WORD_COUNTS = """
WITH x AS (SELECT _id, CAST(trunc(try_cast(CASE WHEN review_score IN """ + _TOKENS + """ THEN NULL
                                               ELSE review_score END AS DECIMAL(38,10))) AS INTEGER) AS score,
                  CASE WHEN review_comment_message IN """ + _TOKENS + """ THEN NULL ELSE review_comment_message END AS m
           FROM order_reviews),
w AS (SELECT _id, CASE WHEN score <= 2 THEN 'negative' WHEN score = 3 THEN 'neutral' ELSE 'positive' END AS sentiment,
             unnest(regexp_split_to_array(lower(nfc_normalize(m)), '[^\\p{L}\\p{N}]+')) AS word
      FROM x WHERE m IS NOT NULL AND score BETWEEN 1 AND 5)
SELECT sentiment, word, count(*) AS occurrences, count(DISTINCT _id) AS documents
FROM w WHERE word <> '' GROUP BY 1, 2"""

REPEATED_REVIEW_TEXTS = """
WITH x AS (SELECT CASE WHEN order_id IN """ + _TOKENS + """ THEN NULL ELSE order_id END AS order_id,
                  lower(regexp_replace(regexp_replace(
                      CASE WHEN review_comment_message IN """ + _TOKENS + """ THEN NULL ELSE review_comment_message END,
                      '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) AS t
           FROM order_reviews)
SELECT t AS normalized_text, count(DISTINCT order_id) AS orders, count(*) AS documents
FROM x WHERE t IS NOT NULL AND t <> '' GROUP BY 1 HAVING count(DISTINCT order_id) >= 2"""

INSTALLMENT_MIX = ENRICHED_CTE + _LINES + """
SELECT payment_type, payment_installments, count(*) AS payments,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value FROM dpay GROUP BY 1, 2"""

VOUCHER_USAGE_BY_MONTH = ENRICHED_CTE + _LINES + """,
v AS (SELECT order_id, sum(payment_value) AS vv FROM dpay WHERE payment_type = 'voucher' GROUP BY 1)
SELECT CAST(date_trunc('month', hd.purchase_time) AS DATE) AS month_start, count(*) AS orders,
       count(v.vv) AS voucher_orders, CAST(coalesce(sum(v.vv), 0) AS DECIMAL(20,2)) AS voucher_value,
       count(v.vv) / count(*) AS voucher_share
FROM hd LEFT JOIN v USING (order_id) WHERE hd.purchase_time IS NOT NULL GROUP BY 1"""

ORDER_TOTALS_RECONCILIATION = ENRICHED_CTE + _LINES + """,
it AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS items_total FROM lk GROUP BY 1),
pt AS (SELECT order_id, sum(payment_value) AS paid_total FROM dpay GROUP BY 1)
SELECT e.order_id, CAST(it.items_total AS DECIMAL(20,2)) AS items_total,
       CAST(pt.paid_total AS DECIMAL(20,2)) AS paid_total, e.payment_value AS warehouse_value,
       CAST(pt.paid_total - it.items_total AS DECIMAL(20,2)) AS paid_minus_items
FROM e LEFT JOIN it USING (order_id) LEFT JOIN pt USING (order_id)"""

FACT_ORDER_LINE = ENRICHED_CTE + _LINES + """,
pt AS (SELECT order_id, sum(payment_value) * 100 AS paid FROM dpay GROUP BY 1),
w0 AS (SELECT lk.*, pt.paid, (price + coalesce(freight_value, 0)) * 100 AS w,
              sum((price + coalesce(freight_value, 0)) * 100) OVER (PARTITION BY order_id) AS t,
              count(*) OVER (PARTITION BY order_id) AS n
       FROM lk LEFT JOIN pt USING (order_id)),
w1 AS (SELECT *, CASE WHEN t = 0 THEN CAST(paid AS HUGEINT) // n
                      ELSE (CAST(paid AS HUGEINT) * CAST(w AS HUGEINT)) // CAST(t AS HUGEINT) END AS share FROM w0),
w2 AS (SELECT *, share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY order_item_id)
                                   <= CAST(paid AS HUGEINT) - sum(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS cents FROM w1)
SELECT w2.order_id, w2.order_item_id, w2.product_id, w2.seller_id,
       CASE WHEN prf.product_id IS NOT NULL THEN coalesce(prf.product_category_name, 'Not informed') END AS product_category,
       e.order_status, e.order_datetime, e.customer_city, e.customer_state, w2.price, w2.freight_value,
       CAST(CAST(cents AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS paid_value
FROM w2 JOIN e USING (order_id) LEFT JOIN prf ON w2.product_id = prf.product_id"""

DAILY_ORDER_BACKLOG = f"""WITH h AS (
  SELECT {_nt('order_id')} AS order_id, lower(trim({_nt('order_status')})) AS s, row_number() OVER () AS pos,
         CAST({_parse_ts('order_purchase_timestamp')} AS DATE) AS p, CAST({_parse_ts('order_approved_at')} AS DATE) AS a,
         CAST({_parse_ts('order_delivered_carrier_date')} AS DATE) AS c, CAST({_parse_ts('order_delivered_customer_date')} AS DATE) AS d,
         CAST({_parse_ts('order_estimated_delivery_date')} AS DATE) AS due FROM order_headers),
o AS (SELECT * FROM (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1)
      WHERE p IS NOT NULL AND coalesce(s, '') NOT IN ('canceled', 'unavailable') AND (coalesce(s, '') <> 'delivered' OR d IS NOT NULL)),
days AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
x AS (SELECT day, due, CASE WHEN d <= day THEN 'delivered' WHEN c <= day THEN 'shipped' WHEN a <= day THEN 'approved' ELSE 'purchased' END AS stage
      FROM days JOIN o ON p <= day)
SELECT day AS snapshot_date, g.stage, count(x.stage) AS open_orders, count(CASE WHEN x.due < day THEN 1 END) AS overdue_orders
FROM days CROSS JOIN (SELECT unnest(['purchased', 'approved', 'shipped']) AS stage) g LEFT JOIN x USING (day, stage) GROUP BY 1, 2"""

DIM_CUSTOMER_HISTORY = ENRICHED_CTE + """,
z AS (SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS zip
      FROM (SELECT *, row_number() OVER () AS pos FROM shop_customers)
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1),
b AS (SELECT z.customer_unique_id, z.zip, e.order_id, e.order_datetime AS t, e.customer_city, e.customer_state
      FROM e JOIN z USING (customer_id) WHERE e.order_datetime IS NOT NULL),
m AS (SELECT *, CASE WHEN zip IS NOT DISTINCT FROM lag(zip) OVER q AND row_number() OVER q > 1 THEN 0 ELSE 1 END AS new
      FROM b WINDOW q AS (PARTITION BY customer_unique_id ORDER BY t, order_id)),
v AS (SELECT *, sum(new) OVER (PARTITION BY customer_unique_id ORDER BY t, order_id) AS version FROM m),
g AS (SELECT customer_unique_id, CAST(version AS INTEGER) AS version, arg_min(zip, (t, order_id)) AS zip_code_prefix,
             arg_min(customer_city, (t, order_id)) AS customer_city, arg_min(customer_state, (t, order_id)) AS customer_state,
             min(t) AS valid_from, count(*) AS orders FROM v GROUP BY 1, 2)
SELECT customer_unique_id, version, zip_code_prefix, customer_city, customer_state, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to, orders FROM g"""

CUMULATIVE_REVENUE_BY_DAY = ENRICHED_CTE + _LINES + """,
d AS (SELECT CAST(order_datetime AS DATE) AS purchase_date, count(*) AS orders,
             CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) AS revenue
      FROM e WHERE order_datetime IS NOT NULL GROUP BY 1)
SELECT purchase_date, orders, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(purchase_date) ORDER BY purchase_date) AS DECIMAL(20,2))
         AS year_to_date
FROM d"""

ORPHAN_CHILD_ROWS = ENRICHED_CTE + _LINES + """
SELECT 'order_lines' AS child_table, 'order_id' AS child_column, order_id AS value, count(*) AS rows FROM l
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM h WHERE order_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_payments', 'order_id', order_id, count(*) FROM p
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM h WHERE order_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_reviews', 'order_id', order_id, count(*) FROM r
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM h WHERE order_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_lines', 'product_id', product_id, count(*) FROM l
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM pr WHERE product_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'order_headers', 'customer_id', customer_id, count(*) FROM h
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM c WHERE customer_id IS NOT NULL)
GROUP BY 3"""

APPROX_TOP_PRODUCTS = """
SELECT product_id, CAST(count(*) AS DOUBLE) AS lines_estimate FROM order_lines GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_lines)"""

STREAM_LATE_ARRIVALS = """
WITH h AS (SELECT order_id, row_number() OVER () AS row_number,
                  CASE WHEN regexp_matches(order_purchase_timestamp, """ + _TS + """)
                       THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END AS t
           FROM order_headers),
w AS (SELECT *, max(t) OVER (ORDER BY row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM h)
SELECT row_number, CASE WHEN order_id IN """ + _TOKENS + """ THEN NULL ELSE order_id END AS order_id,
       t AS purchase_time, CAST(date_diff('second', t, newest) AS BIGINT) AS lateness_seconds
FROM w WHERE t IS NOT NULL AND date_diff('second', t, newest) > 86400"""

CUSTOMER_IDENTITY_GROUPS = """
WITH RECURSIVE e AS (
  SELECT DISTINCT 'c:' || customer_id AS a, 'p:' || customer_unique_id AS b FROM shop_customers
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL),
u AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (SELECT a, a FROM u UNION SELECT reach.node, u.b FROM reach JOIN u ON u.a = reach.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node),
g AS (SELECT component, min(CASE WHEN node LIKE 'p:%' THEN substr(node, 3) END) AS group_id,
             count(*) FILTER (WHERE node LIKE 'c:%') AS group_customers,
             count(*) FILTER (WHERE node LIKE 'p:%') AS group_persons FROM comp GROUP BY 1)
SELECT substr(comp.node, 3) AS customer_id, g.group_id, g.group_customers, g.group_persons
FROM comp JOIN g USING (component) WHERE comp.node LIKE 'c:%'"""

_BASKETS = ENRICHED_CTE + _LINES + """,
bk AS (SELECT DISTINCT lk.order_id, cat.product_category AS item FROM lk JOIN cat USING (product_id)),
nb AS (SELECT count(DISTINCT order_id) AS b FROM bk),
bar AS (SELECT greatest(2, ceil(0.0005 * b)) AS bar, b FROM nb),
pr2 AS (SELECT x.item AS category_a, y.item AS category_b, count(*) AS orders
        FROM bk x JOIN bk y ON x.order_id = y.order_id AND x.item < y.item GROUP BY 1, 2),
fp2 AS (SELECT pr2.*, pr2.orders / bar.b AS support FROM pr2, bar WHERE pr2.orders >= bar.bar),
si AS (SELECT item, count(*) AS n FROM bk GROUP BY 1)
"""

FREQUENT_CATEGORY_PAIRS = _BASKETS + "SELECT category_a, category_b, orders, support FROM fp2"

CATEGORY_ASSOCIATION_RULES = _BASKETS + """,
rl AS (SELECT category_a AS antecedent, category_b AS consequent, orders FROM fp2
       UNION ALL SELECT category_b, category_a, orders FROM fp2)
SELECT antecedent, consequent, orders, orders / sa.n AS confidence,
       (orders / sa.n) / (sc.n / (SELECT b FROM nb)) AS lift
FROM rl JOIN si sa ON sa.item = antecedent JOIN si sc ON sc.item = consequent
WHERE orders / sa.n >= 0.05"""


def _profile(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, text in cols:
        tok = f"count(*) FILTER (WHERE {c} IN {_TOKENS})" if text else "0"
        blank = f"count(*) FILTER (WHERE regexp_full_match({c}, '[ \\t\\n\\x0B\\f\\r]+'))" if text else "0"
        parts.append(f"SELECT '{table}' AS source, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, CAST({tok} AS BIGINT) AS token_rows, "
                     f"CAST({blank} AS BIGINT) AS blank_rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _source_columns():
    from starmart.schemas import LOAD_SOURCES, SOURCES
    from pyspark.sql import types as T
    return {n: [(f.name, isinstance(f.dataType, T.StringType)) for f in SOURCES[n].fields] for n in LOAD_SOURCES}


MISSING_VALUE_PROFILE = "\nUNION ALL\n".join(_profile(t, cols) for t, cols in _source_columns().items())


def _dup(table: str, keys: list[str], cols: list[tuple[str, bool]]) -> str:
    clean = ", ".join(f"{_nt(c) if text else c} AS {c}" for c, text in cols)
    key_list = "[" + ", ".join(f"CAST({k} AS VARCHAR)" for k in keys) + "]"
    null_any = " OR ".join(f"{k} IS NULL" for k in keys)
    all_cols = ", ".join(c for c, _ in cols)
    return (f"SELECT '{table}' AS source, {key_list} AS key_value, count(*) AS rows, "
            f"count(DISTINCT ({all_cols})) AS distinct_rows "
            f"FROM (SELECT {clean} FROM {table}) GROUP BY {', '.join(keys)} "
            f"HAVING count(*) >= 2 OR bool_or({null_any})")


_KEYS = {"order_headers": ["order_id"], "order_lines": ["order_id", "order_item_id"],
         "order_payments": ["order_id", "payment_sequential", "payment_type"],
         "shop_customers": ["customer_id"], "catalog_products": ["product_id"],
         "order_reviews": ["review_id"]}

SOURCE_KEY_DUPLICATES = "\nUNION ALL\n".join(_dup(t, _KEYS[t], cols) for t, cols in _source_columns().items())

_ID_COLS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id", "review_id")

CANONICAL_IDS = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS source, '{c}' AS column_name, {_nt(c)} AS raw_id, {_canon(_nt(c))} AS canonical_id "
    f"FROM {t} WHERE {_nt(c)} IS NOT NULL"
    for t, cols in _source_columns().items() for c, _ in cols if c in _ID_COLS)

SCAN_REVIEW_DOCUMENTS = """
SELECT _id, order_id, review_score AS review_score_text,
       CAST(trunc(try_cast(""" + _nt("review_score") + """ AS DECIMAL(38,10))) AS INTEGER) AS review_score,
       CAST(('0x' || substr(_id, 1, 8))::UBIGINT AS BIGINT) AS arrival_second
FROM order_reviews"""

_BAD_ID = "NOT regexp_full_match(lower(replace(regexp_replace(regexp_replace({c}, '(?i)^urn:uuid:', ''), '^\\{{(.*)\\}}$', '\\1'), '-', '')), '[0-9a-f]{{32}}')"


def _quarantine(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    ts = {"order_headers": ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                            "order_delivered_customer_date", "order_estimated_delivery_date"),
          "order_lines": ("shipping_limit_date",)}.get(table, ())
    amounts = {"order_lines": ("price", "freight_value"), "order_payments": ("payment_value",)}.get(table, ())
    base = f"(SELECT *, row_number() OVER () AS row_number FROM {table})"
    for c, _text in cols:
        v = _nt(c) if _text else c
        if c in _ID_COLS:
            cond, reason = f"{v} IS NOT NULL AND " + _BAD_ID.format(c=v), "bad_id"
        elif c in ts:
            cond, reason = f"{v} IS NOT NULL AND ({_parse_ts(v)}) IS NULL", "bad_timestamp"
        elif c == "review_score" and table == "order_reviews":
            sc = f"CAST(trunc(try_cast({v} AS DECIMAL(38,10))) AS INTEGER)"
            cond, reason = f"{v} IS NOT NULL AND ({sc} IS NULL OR {sc} < 1 OR {sc} > 5)", "bad_score"
        elif c in amounts:
            cond, reason = f"{c} IS NOT NULL AND {c} < 0", "negative_amount"
        else:
            continue
        parts.append(f"SELECT '{table}' AS source, row_number, '{c}' AS column_name, "
                     f"CAST({c} AS VARCHAR) AS bad_value, '{reason}' AS reason FROM {base} WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


QUARANTINE_INVALID_ROWS = "\nUNION ALL\n".join(_quarantine(t, cols) for t, cols in _source_columns().items())

INGEST_RAW_SOURCES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, count(*) AS rows_read, count(*) FILTER (WHERE {_nt(k)} IS NULL) AS null_key_rows, "
    f"count(DISTINCT {_nt(k)}) AS distinct_keys FROM {t}"
    for t, k in (("order_headers", "order_id"), ("order_lines", "order_id"), ("order_payments", "order_id"),
                 ("shop_customers", "customer_id"), ("catalog_products", "product_id"), ("order_reviews", "_id")))

ALL = {
    "enriched_orders": ENRICHED_ORDERS,
    "dim_order_status": DIM_ORDER_STATUS,
    "dim_time": DIM_TIME,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_payment_method": DIM_PAYMENT_METHOD,
    "fact_order": FACT_ORDER,
    "sales_by_category": SALES_BY_CATEGORY,
    "sales_by_period": SALES_BY_PERIOD,
    "sales_by_location": SALES_BY_LOCATION,
    "sales_by_payment_method": SALES_BY_PAYMENT_METHOD,
    "sales_by_status": SALES_BY_STATUS,
    "sales_by_category_english": SALES_BY_CATEGORY_ENGLISH,
    "sales_cube_state_category_year": SALES_CUBE_STATE_CATEGORY_YEAR,
    "sales_rollup_state_city": SALES_ROLLUP_STATE_CITY,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH,
    "orders_by_weekday_hour": ORDERS_BY_WEEKDAY_HOUR,
    "top_categories_per_state": TOP_CATEGORIES_PER_STATE,
    "distinct_payments": DISTINCT_PAYMENTS,
    "status_change_audit": STATUS_CHANGE_AUDIT,
    "orders_without_lines": ORDERS_WITHOUT_LINES,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE,
    "seller_scorecard": SELLER_SCORECARD,
    "unsold_products": UNSOLD_PRODUCTS,
    "category_translation_gaps": CATEGORY_TRANSLATION_GAPS,
    "freight_ratio_by_state_category": FREIGHT_RATIO_BY_STATE_CATEGORY,
    "product_daily_sales": PRODUCT_DAILY_SALES,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "order_value_anomalies": ORDER_VALUE_ANOMALIES,
    "repeat_buyers": REPEAT_BUYERS,
    "rfm_segments": RFM_SEGMENTS,
    "cohort_retention": COHORT_RETENTION,
    "buyers_with_several_states": BUYERS_WITH_SEVERAL_STATES,
    "delivery_performance_by_state": DELIVERY_PERFORMANCE_BY_STATE,
    "delivery_delay_vs_score": DELIVERY_DELAY_VS_SCORE,
    "seller_delivery_performance": SELLER_DELIVERY_PERFORMANCE,
    "approval_lag_by_payment_type": APPROVAL_LAG_BY_PAYMENT_TYPE,
    "review_score_distribution": REVIEW_SCORE_DISTRIBUTION,
    "review_response_time": REVIEW_RESPONSE_TIME,
    "review_word_counts": REVIEW_WORD_COUNTS,
    "repeated_review_texts": REPEATED_REVIEW_TEXTS,
    "installment_mix": INSTALLMENT_MIX,
    "voucher_usage_by_month": VOUCHER_USAGE_BY_MONTH,
    "order_totals_reconciliation": ORDER_TOTALS_RECONCILIATION,
    "cumulative_revenue_by_day": CUMULATIVE_REVENUE_BY_DAY,
    "orphan_child_rows": ORPHAN_CHILD_ROWS,
    "approx_top_products": APPROX_TOP_PRODUCTS,
    "stream_late_arrivals": STREAM_LATE_ARRIVALS,
    "customer_identity_groups": CUSTOMER_IDENTITY_GROUPS,
    "frequent_category_pairs": FREQUENT_CATEGORY_PAIRS,
    "category_association_rules": CATEGORY_ASSOCIATION_RULES,
    "missing_value_profile": MISSING_VALUE_PROFILE,
    "source_key_duplicates": SOURCE_KEY_DUPLICATES,
    "canonical_ids": CANONICAL_IDS,
    "scan_review_documents": SCAN_REVIEW_DOCUMENTS,
    "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS,
    "ingest_raw_sources": INGEST_RAW_SOURCES,
    "fact_order_line": FACT_ORDER_LINE,
    "daily_order_backlog": DAILY_ORDER_BACKLOG,
    "dim_customer_history": DIM_CUSTOMER_HISTORY,
}
