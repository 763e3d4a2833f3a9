-- Training rows scored by the fixed two-tree stand-in model.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@
SELECT category, order_date,
       CASE WHEN rolling_mean_30 <= 40 THEN 20.0 WHEN lag_7 <= 50 THEN 45.0 ELSE 80.0 END
       + 0.5 * CASE WHEN is_weekend <= 0.5 THEN -2.0 ELSE 5.0 END AS tree_pred
FROM ts
