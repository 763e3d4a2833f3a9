-- Shared CTEs: kept order lines and the daily demand roll-up.
items AS (
  SELECT DISTINCT ON (order_item_id) * FROM order_lines ORDER BY order_item_id
),
typed_items AS (
  SELECT order_item_id, category_name AS category,
         CASE WHEN regexp_full_match(order_ts, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END AS order_ts,
         quantity, sales, discount_rate, late_delivery_risk AS late_flag, ingest_ts
  FROM items
),
kept AS (SELECT * FROM typed_items WHERE order_ts IS NOT NULL AND category IS NOT NULL),
daily AS (
  SELECT category, CAST(order_ts AS DATE) AS order_date,
         CAST(SUM(quantity) AS BIGINT) AS quantity,
         CAST(COALESCE(SUM(sales), 0) AS DOUBLE) AS sales,
         AVG(discount_rate) AS avg_discount_rate,
         AVG(late_flag) AS late_delivery_risk
  FROM kept GROUP BY 1, 2
)
