-- Daily demand over lines that arrive at most three days after the end of their order day.
WITH @@include daily_demand_ctes@@,
on_time AS (
  SELECT * FROM kept
  WHERE epoch_us(ingest_ts) <= epoch_us(CAST(CAST(order_ts AS DATE) AS TIMESTAMP)) + CAST(86400 + 259200 AS BIGINT) * 1000000
)
SELECT category, CAST(order_ts AS DATE) AS order_date,
       CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(COALESCE(SUM(sales), 0) AS DOUBLE) AS sales,
       AVG(discount_rate) AS avg_discount_rate,
       AVG(late_flag) AS late_delivery_risk
FROM on_time GROUP BY 1, 2
