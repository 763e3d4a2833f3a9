-- Share of held-out weeks whose demand the reorder point of the training days covers.
WITH @@include daily_demand_ctes@@, @@include per_series_split_ctes@@,
train AS (
  SELECT category, count(*) AS n, AVG(quantity) AS mean_q,
         CASE WHEN count(*) >= 10 THEN stddev_samp(quantity) END AS sd_q
  FROM ps WHERE is_train GROUP BY 1
),
point AS (
  SELECT category, n, round_even((mean_q * 7 + round_even(1.65 * sd_q * sqrt(7) * 10, 0) / 10) * 10, 0) / 10 AS rp
  FROM train
),
ends AS (
  SELECT category, CAST(unnest(generate_series(cutoff + INTERVAL 7 DAY, CAST(last AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT category, max(cutoff_date) AS cutoff, max(order_date) AS last FROM ps GROUP BY 1)
),
weeks AS (
  SELECT e.category, e.day, COALESCE(SUM(p.quantity), 0) AS total
  FROM ends e LEFT JOIN ps p ON p.category = e.category AND p.order_date BETWEEN e.day - 6 AND e.day
  GROUP BY 1, 2
),
found AS (
  SELECT category, any_value(n) AS n, any_value(rp) AS rp, count(day) AS n_windows,
         count(*) FILTER (WHERE total <= rp) AS covered
  FROM point LEFT JOIN weeks USING (category) GROUP BY 1
)
SELECT category, CASE WHEN n >= 10 AND n_windows > 0 THEN 'ok' ELSE 'insufficient_history' END AS status,
       CAST(0.95 AS DOUBLE) AS service_level,
       CASE WHEN n >= 10 AND n_windows > 0 THEN rp END AS reorder_point, n_windows,
       CASE WHEN n >= 10 AND n_windows > 0 THEN covered END AS covered_windows,
       CASE WHEN n >= 10 AND n_windows > 0 THEN covered / n_windows END AS achieved_service_level
FROM found
