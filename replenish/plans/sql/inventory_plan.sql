-- Inventory plan per category at the defaults (L 7, service 0.95, S 50, H 2).
WITH @@include daily_demand_ctes@@, @@include plan_stats_ctes@@,
p AS (
  SELECT category, n_days >= 10 AS ok, mean_q, sd_q,
         round_even(1.65 * sd_q * sqrt(7) * 10, 0) / 10 AS ss
  FROM stats
)
SELECT category, CASE WHEN ok THEN 'ok' ELSE 'insufficient_history' END AS status,
       CASE WHEN ok THEN round_even(mean_q * 10, 0) / 10 END AS avg_daily_demand,
       CASE WHEN ok THEN round_even(sd_q * 10, 0) / 10 END AS demand_std,
       7 AS lead_time_days, CAST(0.95 AS DOUBLE) AS service_level,
       CASE WHEN ok THEN ss END AS safety_stock,
       CASE WHEN ok THEN round_even((mean_q * 7 + ss) * 10, 0) / 10 END AS reorder_point,
       CASE WHEN ok THEN round_even(sqrt(2 * mean_q * 365 * 50 / 2) * 10, 0) / 10 END AS economic_order_quantity,
       CASE WHEN ok THEN round_even(mean_q * 365, 0) END AS annual_demand_estimate
FROM p
