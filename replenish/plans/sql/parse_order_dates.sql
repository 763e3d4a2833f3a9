-- Lenient parse: lines whose order time parses, repeats kept.
SELECT * FROM (
  SELECT order_item_id, category_name AS category,
         CASE WHEN regexp_full_match(order_ts, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END AS order_ts
  FROM order_lines
) WHERE order_ts IS NOT NULL
