-- Demand statistics per category.
WITH @@include daily_demand_ctes@@, @@include plan_stats_ctes@@
SELECT category, CASE WHEN n_days < 10 THEN 'insufficient_history' ELSE 'ok' END AS status,
       CAST(n_days AS BIGINT) AS n_days, mean_q AS mean_quantity, sd_q AS std_quantity,
       mean_q * 365 AS annual_demand
FROM stats
