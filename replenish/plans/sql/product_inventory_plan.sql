-- Inventory plan per product at the defaults (L 7, service 0.95, S 50, H 2).
WITH @@include daily_demand_ctes@@,
per_day AS (
  SELECT i.product_id, CAST(t.order_ts AS DATE) AS order_date, SUM(i.quantity) AS quantity
  FROM typed_items t JOIN items i USING (order_item_id)
  WHERE t.order_ts IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT product_id, count(*) >= 10 AS ok, AVG(quantity) AS mean_q,
         CASE WHEN count(*) >= 10 THEN stddev_samp(quantity) END AS sd_q
  FROM per_day GROUP BY 1
),
s AS (SELECT *, round_even(1.65 * sd_q * sqrt(7) * 10, 0) / 10 AS ss FROM p)
SELECT product_id, CASE WHEN ok THEN 'ok' ELSE 'insufficient_history' END AS status,
       CASE WHEN ok THEN round_even(mean_q * 10, 0) / 10 END AS avg_daily_demand,
       round_even(sd_q * 10, 0) / 10 AS demand_std,
       7 AS lead_time_days, CAST(0.95 AS DOUBLE) AS service_level,
       ss AS safety_stock,
       CASE WHEN ok THEN round_even((mean_q * 7 + ss) * 10, 0) / 10 END AS reorder_point,
       CASE WHEN ok AND mean_q >= 0 THEN round_even(sqrt(2 * greatest(mean_q, 0) * 365 * 50 / 2) * 10, 0) / 10 END
         AS economic_order_quantity,
       CASE WHEN ok THEN round_even(mean_q * 365, 0) END AS annual_demand_estimate
FROM s
