-- Default plans of the fifteen categories with the largest total quantity.
WITH @@include daily_demand_ctes@@, @@include plan_stats_ctes@@,
top AS (
  SELECT *, row_number() OVER (ORDER BY total_quantity DESC, category) AS rank FROM stats
  ORDER BY total_quantity DESC, category LIMIT 15
),
p AS (SELECT *, n_days >= 10 AS ok, round_even(1.65 * sd_q * sqrt(7) * 10, 0) / 10 AS ss FROM top)
SELECT CAST(rank AS INTEGER) AS rank, category, CAST(total_quantity AS BIGINT) AS total_quantity,
       CASE WHEN ok THEN 'ok' ELSE 'insufficient_history' END AS status,
       CASE WHEN ok THEN round_even(mean_q * 10, 0) / 10 END AS avg_daily_demand,
       CASE WHEN ok THEN round_even(sd_q * 10, 0) / 10 END AS demand_std,
       7 AS lead_time_days, CAST(0.95 AS DOUBLE) AS service_level,
       CASE WHEN ok THEN ss END AS safety_stock,
       CASE WHEN ok THEN round_even((mean_q * 7 + ss) * 10, 0) / 10 END AS reorder_point,
       CASE WHEN ok THEN round_even(sqrt(2 * mean_q * 365 * 50 / 2) * 10, 0) / 10 END AS economic_order_quantity,
       CASE WHEN ok THEN round_even(mean_q * 365, 0) END AS annual_demand_estimate
FROM p
