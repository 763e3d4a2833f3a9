-- Per-category demand statistics behind the inventory formulas: CTE stats.
stats AS (
  SELECT category, count(*) AS n_days, AVG(quantity) AS mean_q,
         CASE WHEN count(*) >= 2 THEN stddev_samp(quantity) END AS sd_q,
         SUM(quantity) AS total_quantity
  FROM daily GROUP BY 1
)
