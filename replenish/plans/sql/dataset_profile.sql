-- Sizes and date range of the raw export and its roll-up.
WITH @@include daily_demand_ctes@@,
parsed AS (
  SELECT order_item_id, category_name,
         CASE WHEN regexp_full_match(order_ts, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END AS ts
  FROM order_lines
)
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM (DESCRIBE order_lines)) AS INTEGER) AS raw_columns,
       CAST(count(DISTINCT order_item_id) AS BIGINT) AS distinct_order_items,
       CAST(count(ts) AS BIGINT) AS dated_rows,
       min(ts) AS first_order_ts, max(ts) AS last_order_ts,
       CAST(count(DISTINCT CASE WHEN ts IS NOT NULL THEN category_name END) AS BIGINT) AS categories,
       CAST((SELECT count(*) FROM daily) AS BIGINT) AS daily_rows
FROM parsed
