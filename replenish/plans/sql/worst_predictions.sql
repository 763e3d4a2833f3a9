-- Ten held-out rows with the largest absolute percentage error of rolling_mean_30.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@,
s AS (
  SELECT category, order_date, quantity, rolling_mean_30 AS pred,
         CASE WHEN quantity <> 0 THEN 100 * abs(quantity - rolling_mean_30) / quantity END AS abs_pct_error
  FROM ts_split WHERE NOT is_train
)
SELECT CAST(row_number() OVER (ORDER BY abs_pct_error DESC NULLS LAST, category, order_date) AS INTEGER) AS rank,
       category, order_date, quantity, pred, abs_pct_error
FROM s ORDER BY abs_pct_error DESC NULLS LAST, category, order_date LIMIT 10
