-- Every logged inventory request answered with its own parameters.
WITH @@include daily_demand_ctes@@, @@include plan_stats_ctes@@,
r AS (
  SELECT request_id, category_name,
         CAST(COALESCE(lead_time_days, 7) AS INTEGER) AS lead_time_days,
         COALESCE(service_level, 0.95) AS service_level,
         COALESCE(order_cost, 50.0) AS order_cost,
         COALESCE(holding_cost, 2.0) AS holding_cost
  FROM inventory_requests
),
j AS (
  SELECT r.*, s.n_days, s.mean_q, s.sd_q,
         CASE WHEN s.n_days IS NULL THEN 'not_found'
              WHEN r.lead_time_days < 0 OR r.order_cost < 0 THEN 'invalid_parameters'
              WHEN s.n_days < 10 THEN 'insufficient_history' ELSE 'ok' END AS status,
         CASE WHEN r.service_level = 0.90 THEN 1.28 WHEN r.service_level = 0.95 THEN 1.65
              WHEN r.service_level = 0.97 THEN 1.88 WHEN r.service_level = 0.99 THEN 2.33
              ELSE 1.65 END AS z
  FROM r LEFT JOIN stats s ON r.category_name = s.category
),
k AS (SELECT *, status = 'ok' AS ok, round_even(z * sd_q * sqrt(lead_time_days) * 10, 0) / 10 AS ss FROM j)
SELECT request_id, category_name, status, lead_time_days, service_level, order_cost, holding_cost,
       CASE WHEN ok THEN round_even(mean_q * 10, 0) / 10 END AS avg_daily_demand,
       CASE WHEN ok THEN round_even(sd_q * 10, 0) / 10 END AS demand_std,
       CASE WHEN ok THEN ss END AS safety_stock,
       CASE WHEN ok THEN round_even((mean_q * lead_time_days + ss) * 10, 0) / 10 END AS reorder_point,
       CASE WHEN ok AND holding_cost > 0
            THEN round_even(sqrt(2 * mean_q * 365 * order_cost / holding_cost) * 10, 0) / 10 END
         AS economic_order_quantity,
       CASE WHEN ok THEN round_even(mean_q * 365, 0) END AS annual_demand_estimate
FROM k
