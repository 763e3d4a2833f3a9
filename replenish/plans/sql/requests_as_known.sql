-- Every logged inventory request answered from the lines that had arrived by then.
WITH @@include daily_demand_ctes@@, @@include plan_stats_ctes@@,
r AS (
  SELECT request_id, requested_at, category_name,
         CAST(COALESCE(lead_time_days, 7) AS INTEGER) AS lead_time_days,
         COALESCE(service_level, 0.95) AS service_level,
         COALESCE(order_cost, 50.0) AS order_cost,
         COALESCE(holding_cost, 2.0) AS holding_cost
  FROM inventory_requests
),
known_daily AS (
  SELECT request_id, CAST(order_ts AS DATE) AS order_date, SUM(quantity) AS quantity
  FROM r JOIN kept ON r.category_name = kept.category AND kept.ingest_ts <= r.requested_at
  GROUP BY 1, 2
),
known AS (
  SELECT request_id, count(*) AS n_days, AVG(quantity) AS mean_q,
         CASE WHEN count(*) >= 2 THEN stddev_samp(quantity) END AS sd_q
  FROM known_daily GROUP BY 1
),
j AS (
  SELECT r.*, k.n_days, k.mean_q, k.sd_q, s.n_days AS now_days, s.mean_q AS now_mean, s.sd_q AS now_sd,
         CASE WHEN k.n_days IS NULL THEN 'not_found'
              WHEN r.lead_time_days < 0 OR r.order_cost < 0 THEN 'invalid_parameters'
              WHEN k.n_days < 10 THEN 'insufficient_history' ELSE 'ok' END AS status,
         CASE WHEN r.service_level = 0.90 THEN 1.28 WHEN r.service_level = 0.95 THEN 1.65
              WHEN r.service_level = 0.97 THEN 1.88 WHEN r.service_level = 0.99 THEN 2.33
              ELSE 1.65 END AS z
  FROM r LEFT JOIN known k USING (request_id) LEFT JOIN stats s ON r.category_name = s.category
),
a AS (
  SELECT *, status = 'ok' AS ok, now_days >= 10 AND lead_time_days >= 0 AND order_cost >= 0 AS now_ok,
         sqrt(greatest(lead_time_days, 0)) AS root FROM j
),
b AS (SELECT *, round_even(z * sd_q * root * 10, 0) / 10 AS ss, round_even(z * now_sd * root * 10, 0) / 10 AS now_ss FROM a)
SELECT request_id, requested_at, category_name, status, lead_time_days, service_level, order_cost, holding_cost,
       COALESCE(n_days, 0) AS known_days,
       CASE WHEN ok THEN round_even(mean_q * 10, 0) / 10 END AS avg_daily_demand,
       CASE WHEN ok THEN round_even(sd_q * 10, 0) / 10 END AS demand_std,
       CASE WHEN ok THEN ss END AS safety_stock,
       CASE WHEN ok THEN round_even((mean_q * lead_time_days + ss) * 10, 0) / 10 END AS reorder_point,
       CASE WHEN ok AND holding_cost > 0 AND mean_q >= 0
            THEN round_even(sqrt(greatest(2 * mean_q * 365 * order_cost / holding_cost, 0)) * 10, 0) / 10 END
         AS economic_order_quantity,
       CASE WHEN ok THEN round_even(mean_q * 365, 0) END AS annual_demand_estimate,
       CASE WHEN now_ok THEN round_even((now_mean * lead_time_days + now_ss) * 10, 0) / 10 END AS current_reorder_point
FROM b
