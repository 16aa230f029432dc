"""DuckDB reference SQL defining the expected results of the order queries."""

from linemill.plans.sql_parts import TAB, strict_timestamp, integer, split, utf16_hash

_VALIDATED_LINES = rf"""
SELECT *,
       CASE WHEN line IS NULL THEN 'null_line'
            WHEN len(f) <> 6 THEN 'field_count'
            WHEN order_time IS NULL THEN 'time'
            WHEN unit_price IS NULL THEN 'price'
            WHEN purchase_num IS NULL THEN 'quantity' END AS reason
FROM (
    SELECT *, f[1] AS user_id, {strict_timestamp("f[2]", "%Y-%m-%d %H:%M:%S.%g")} AS order_time,
           f[3] AS title,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(f[4] AS DOUBLE) END AS unit_price,
           {integer("f[5]")} AS purchase_num, f[6] AS product_id
    FROM (SELECT *, {split()} AS f FROM order_log)
)
"""

ORDERS = f"""
SELECT *, concat(year(order_time), month(order_time)) AS year_month,
       unit_price * purchase_num AS total_price,
       strftime(order_time, '%Y-%m') AS month, CAST(order_time AS DATE) AS order_date
FROM ({_VALIDATED_LINES})
WHERE reason IS NULL
"""

_FIELDS = "user_id, order_time, title, unit_price, purchase_num, product_id"

_BASKET_ITEMS = f"""
SELECT DISTINCT concat_ws({TAB}, user_id, order_time) AS basket, product_id FROM ({ORDERS})
"""

PARSE_ORDERS = f"SELECT line_id, {_FIELDS}, year_month, total_price FROM ({ORDERS})"

ORDER_QUARANTINE = f"""
SELECT line_id, file_name, line, reason FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL
"""

ORDER_FIELD_PROFILE = f"""
SELECT field, count(*) AS n_lines, count(*) FILTER (text IS NULL) AS n_missing,
       count(*) FILTER (text = '') AS n_empty,
       count(*) FILTER (text <> '' AND no_value) AS n_unreadable,
       CAST(max(length(text)) AS INTEGER) AS max_length
FROM (
    SELECT unnest(string_split('{_FIELDS}', ', ')) AS field, unnest(f[:6]) AS text,
           unnest([false, order_time IS NULL, false, unit_price IS NULL, purchase_num IS NULL,
                   false]) AS no_value
    FROM ({_VALIDATED_LINES})
    WHERE line IS NOT NULL
)
GROUP BY field
"""

FORMAT_ORDERS = f"""
SELECT line_id,
       concat_ws({TAB}, user_id, year_month, title, CAST(f[4] AS DECIMAL(38, 2)), purchase_num,
                 product_id) AS record
FROM ({ORDERS})
"""

ORDERED_GROUPS = f"""
SELECT line_id, user_id, year_month, total_price, row_number() OVER by_total AS position
FROM ({ORDERS})
WINDOW by_total AS (PARTITION BY user_id, year_month ORDER BY total_price DESC, line_id)
"""

TOP_ORDERS = f"""
SELECT user_id, year_month, CAST(position AS INTEGER) AS place, line_id, total_price
FROM ({ORDERED_GROUPS})
WHERE position <= 2
"""

TOP_ORDERS_PER_USER_MONTH = f"SELECT * EXCLUDE (line_id) FROM ({TOP_ORDERS})"

ORDER_ANALYTICS = f"""
SELECT line_id, user_id, order_time, total_price,
       rank() OVER by_total AS total_rank, dense_rank() OVER by_total AS total_dense_rank,
       lag(total_price) OVER by_time AS prev_total, lead(total_price) OVER by_time AS next_total,
       sum(total_price) OVER by_time AS running_total
FROM ({ORDERS})
WINDOW by_total AS (PARTITION BY user_id ORDER BY total_price DESC),
       by_time AS (PARTITION BY user_id ORDER BY order_time, line_id)
"""

REDUCE_GROUPS = f"""
WITH records AS (
    SELECT * FROM ({ORDERS})
    QUALIFY coalesce(total_price > max(total_price) OVER (
        PARTITION BY user_id ORDER BY order_time, line_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_price) AS INTEGER) AS record_no,
       line_id, order_time, total_price
FROM records
"""

SHARD_BY_USER = f"""
SELECT *, CAST(key_hash % 8 AS INTEGER) AS shard
FROM (
    SELECT line_id, user_id, year_month, total_price, {utf16_hash("user_id")} AS key_hash
    FROM ({ORDERS})
)
"""

CONVERT_FORMAT = (
    f"SELECT unnest(['parquet', 'orc']) AS format, line_id, {_FIELDS} FROM ({ORDERS})"
)

PARTITION_RESTATE = f"""
WITH marked AS (
    SELECT *, dense_rank() OVER (ORDER BY month DESC) <= 3 AS restated,
           row_number() OVER (PARTITION BY {_FIELDS}) AS copy_no
    FROM ({ORDERS})
)
SELECT month, count(*) AS n_orders, CAST(sum(purchase_num) AS BIGINT) AS units,
       sum(total_price) AS revenue, restated
FROM marked
WHERE copy_no = 1 OR NOT restated
GROUP BY month, restated
"""

ORDER_WAREHOUSE_LAYERS = f"""
SELECT order_date, count(*) AS n_orders, count(DISTINCT user_id) AS n_buyers,
       count(DISTINCT product_id) AS n_products, CAST(sum(purchase_num) AS BIGINT) AS units,
       sum(total_price) AS revenue
FROM (SELECT DISTINCT {_FIELDS}, order_date, total_price FROM ({ORDERS}))
GROUP BY order_date
"""

PARAMETERIZED_REPORT = f"""
SELECT product_id, count(*) AS n_orders, count(DISTINCT user_id) AS n_buyers,
       sum(total_price) AS revenue
FROM ({ORDERS})
WHERE year(order_time) = 2023 AND total_price >= 50 AND user_id <> ''
GROUP BY product_id
"""

TOP_PRODUCTS_PER_MONTH = f"""
WITH sold AS (
    SELECT month, product_id, last(title ORDER BY order_time, line_id) AS title,
           CAST(sum(purchase_num) AS BIGINT) AS units, sum(total_price) AS revenue,
           count(DISTINCT user_id) AS n_buyers
    FROM ({ORDERS})
    GROUP BY month, product_id
)
SELECT month, CAST(row_number() OVER by_units AS INTEGER) AS place, * EXCLUDE (month)
FROM sold
WINDOW by_units AS (PARTITION BY month ORDER BY units DESC, product_id)
QUALIFY place <= 10
"""

USER_MONTHLY_SPEND = f"""
WITH monthly AS (
    SELECT user_id, month, min(year(order_time) * 12 + month(order_time)) AS nth,
           count(*) AS n_orders, sum(total_price) AS spend
    FROM ({ORDERS})
    GROUP BY user_id, month
)
SELECT m.user_id, m.month, m.n_orders, m.spend,
       coalesce(sum(e.spend) FILTER (e.nth = m.nth - 1), 0) AS prev_spend,
       sum(e.spend) FILTER (e.nth >= m.nth - 2) AS spend_3m,
       sum(e.spend) AS spend_to_date
FROM monthly m JOIN monthly e ON e.user_id = m.user_id AND e.nth <= m.nth
GROUP BY ALL
"""

ORDER_ROLLUP = f"""
SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
            WHEN year IS NOT NULL THEN 'year' ELSE 'all' END AS level,
       coalesce(day, month, year, 'all') AS period,
       count(*) AS n_orders, count(DISTINCT user_id) AS n_buyers,
       coalesce(sum(total_price), 0) AS revenue
FROM (SELECT *, month[:4] AS year, strftime(order_time, '%Y-%m-%d') AS day FROM ({ORDERS}))
GROUP BY ROLLUP (year, month, day)
"""

BUYER_COHORT_RETENTION = f"""
WITH visits AS (
    SELECT user_id, order_time, min(order_time) OVER (PARTITION BY user_id) AS first_time,
           min(month) OVER (PARTITION BY user_id) AS cohort
    FROM ({ORDERS})
), sizes AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM visits GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', first_time, order_time) AS INTEGER) AS months_since,
       count(DISTINCT user_id) AS n_buyers, cohort_size, n_buyers / cohort_size AS retention
FROM visits JOIN sizes USING (cohort)
GROUP BY cohort, months_since, cohort_size
"""

PRODUCT_PRICE_HISTORY = f"""
WITH closing AS (
    SELECT product_id, order_date, last(unit_price ORDER BY order_time, line_id) AS unit_price
    FROM ({ORDERS})
    GROUP BY product_id, order_date
), changes AS (
    SELECT * FROM closing
    WINDOW by_day AS (PARTITION BY product_id ORDER BY order_date)
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER by_day
)
SELECT product_id, order_date AS valid_from,
       lead(order_date) OVER (PARTITION BY product_id ORDER BY order_date) AS valid_to, unit_price
FROM changes
"""

ORDER_WIDE_TABLE = f"""
SELECT line_id, user_id, o.product_id, order_time, o.unit_price, purchase_num,
       min(order_date) OVER (PARTITION BY user_id) AS first_order_date,
       first(title) OVER (PARTITION BY o.product_id ORDER BY order_time DESC, line_id DESC)
           AS current_title,
       h.unit_price AS opening_price
FROM ({ORDERS}) o
ASOF LEFT JOIN ({PRODUCT_PRICE_HISTORY}) h
    ON o.product_id = h.product_id AND o.order_date > h.valid_from
"""

SQL_AGGREGATE_FUNCTION = f"""
SELECT product_id, count(*) AS n_orders,
       sum(total_price) FILTER (purchase_num > 0) / sum(purchase_num) FILTER (purchase_num > 0)
           AS mean_price
FROM ({ORDERS})
GROUP BY product_id
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n FROM ({_BASKET_ITEMS})
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
       a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY product_a, product_b, n_a, n_b
HAVING count(*) >= 2
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE items AS ({_BASKET_ITEMS}), needed AS (
    SELECT greatest(3, count(DISTINCT basket) / 2000) AS baskets FROM items
), held AS (
    (SELECT basket, [product_id] AS products FROM items
     QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT baskets FROM needed))
    UNION ALL
    (SELECT h.basket, list_append(h.products, i.product_id)
     FROM held h JOIN items i ON i.basket = h.basket AND i.product_id > h.products[-1]
     QUALIFY count(*) OVER (PARTITION BY h.products, i.product_id) >= (SELECT baskets FROM needed))
)
SELECT products, CAST(len(products) AS INTEGER) AS n_products, count(*) AS n_baskets
FROM held
GROUP BY products
"""
