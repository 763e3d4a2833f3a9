-- Errors of the lag_7 and rolling_mean_30 stand-ins on held-out rows.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@,
long AS (
  SELECT 'lag_7' AS model, category, quantity, lag_7 AS pred FROM ts_split WHERE NOT is_train
  UNION ALL
  SELECT 'rolling_mean_30', category, quantity, rolling_mean_30 FROM ts_split WHERE NOT is_train
)
SELECT model, category, CAST(count(*) AS BIGINT) AS n_rows,
       100 * SUM(abs(quantity - pred)) / nullif(SUM(quantity), 0) AS wape,
       100 * AVG(abs(quantity - pred) / greatest(abs(quantity), pow(2, -52))) AS mape,
       AVG(abs(quantity - pred)) AS mae
FROM long GROUP BY GROUPING SETS ((model, category), (model))
