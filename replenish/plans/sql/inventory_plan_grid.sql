-- Plans for every category across service levels and lead times.
WITH @@include daily_demand_ctes@@, @@include plan_stats_ctes@@,
g AS (
  SELECT s.*, sl.service_level, lt.lead_time_days, s.n_days >= 10 AS ok,
         CASE WHEN sl.service_level = 0.90 THEN 1.28 WHEN sl.service_level = 0.95 THEN 1.65
              WHEN sl.service_level = 0.97 THEN 1.88 ELSE 2.33 END AS z
  FROM stats s,
       (VALUES (0.90), (0.95), (0.97), (0.99)) sl(service_level),
       (VALUES (3), (7), (14), (28)) lt(lead_time_days)
),
k AS (SELECT *, round_even(z * sd_q * sqrt(lead_time_days) * 10, 0) / 10 AS ss FROM g)
SELECT category, CAST(service_level AS DOUBLE) AS service_level, CAST(lead_time_days AS INTEGER) AS lead_time_days,
       CASE WHEN ok THEN 'ok' ELSE 'insufficient_history' END AS status,
       CASE WHEN ok THEN round_even(mean_q * 10, 0) / 10 END AS avg_daily_demand,
       CASE WHEN ok THEN round_even(sd_q * 10, 0) / 10 END AS demand_std,
       CASE WHEN ok THEN ss END AS safety_stock,
       CASE WHEN ok THEN round_even((mean_q * lead_time_days + ss) * 10, 0) / 10 END AS reorder_point,
       CASE WHEN ok THEN round_even(sqrt(2 * mean_q * 365 * 50 / 2) * 10, 0) / 10 END AS economic_order_quantity,
       CASE WHEN ok THEN round_even(mean_q * 365, 0) END AS annual_demand_estimate
FROM k
