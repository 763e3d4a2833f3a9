-- Quarantine: one row per (order item, broken rule).
WITH per_id AS (
  SELECT order_item_id, count(*) AS copies, any_value(order_ts) AS order_ts,
         any_value(category_name) AS category_name, any_value(category_id) AS category_id,
         any_value(quantity) AS quantity
  FROM order_lines GROUP BY 1
),
j AS (SELECT p.*, c.category_name AS catalog_name FROM per_id p LEFT JOIN categories c USING (category_id)),
r AS (
  SELECT order_item_id, 'missing_order_ts' AS reason, copies, NULL AS raw_value FROM j WHERE order_ts IS NULL
  UNION ALL
  SELECT order_item_id, 'bad_order_ts', copies, order_ts FROM j
  WHERE order_ts IS NOT NULL AND (NOT regexp_full_match(order_ts, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                                  OR try_strptime(order_ts, '%m/%d/%Y %H:%M') IS NULL)
  UNION ALL
  SELECT order_item_id, 'missing_category', copies, NULL FROM j WHERE category_name IS NULL
  UNION ALL
  SELECT order_item_id, 'category_mismatch', copies, category_name FROM j
  WHERE category_name IS NOT NULL AND category_name IS DISTINCT FROM catalog_name
  UNION ALL
  SELECT order_item_id, 'nonpositive_quantity', copies, CAST(quantity AS VARCHAR) FROM j WHERE quantity <= 0
  UNION ALL
  SELECT order_item_id, 'repeated_delivery', copies, NULL FROM j WHERE copies > 1
)
SELECT order_item_id, reason, CAST(copies AS BIGINT) AS copies, CAST(raw_value AS VARCHAR) AS raw_value FROM r
