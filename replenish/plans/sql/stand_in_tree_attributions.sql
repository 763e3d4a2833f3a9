-- Shapley attributions of the fixed one-tree stand-in, long form.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@,
a AS (
  SELECT *,
    CASE WHEN rolling_mean_30 <= 40 AND lag_7 <= 50 THEN -11.75
         WHEN rolling_mean_30 <= 40 THEN -18.75
         WHEN lag_7 <= 50 THEN 17.625 ELSE 28.125 END AS a_rm30,
    CASE WHEN rolling_mean_30 <= 40 AND lag_7 <= 50 THEN -1.75
         WHEN rolling_mean_30 <= 40 THEN 5.25
         WHEN lag_7 <= 50 THEN -6.125 ELSE 18.375 END AS a_lag7
  FROM ts
)
SELECT category, order_date, feature, feature_value, CAST(attribution AS DOUBLE) AS attribution,
       CAST(33.5 AS DOUBLE) AS base_value FROM (
  SELECT category, order_date, 'category_code' AS feature, CAST(category_code AS DOUBLE) AS feature_value, 0.0 AS attribution FROM a
  UNION ALL SELECT category, order_date, 'day_of_week', CAST(day_of_week AS DOUBLE), 0.0 FROM a
  UNION ALL SELECT category, order_date, 'is_weekend', CAST(is_weekend AS DOUBLE), 0.0 FROM a
  UNION ALL SELECT category, order_date, 'month', CAST(month AS DOUBLE), 0.0 FROM a
  UNION ALL SELECT category, order_date, 'week_of_year', CAST(week_of_year AS DOUBLE), 0.0 FROM a
  UNION ALL SELECT category, order_date, 'lag_1', lag_1, 0.0 FROM a
  UNION ALL SELECT category, order_date, 'lag_7', lag_7, a_lag7 FROM a
  UNION ALL SELECT category, order_date, 'lag_14', lag_14, 0.0 FROM a
  UNION ALL SELECT category, order_date, 'rolling_mean_7', rolling_mean_7, 0.0 FROM a
  UNION ALL SELECT category, order_date, 'rolling_mean_30', rolling_mean_30, a_rm30 FROM a
  UNION ALL SELECT category, order_date, 'avg_discount_rate', avg_discount_rate, 0.0 FROM a
  UNION ALL SELECT category, order_date, 'late_delivery_risk', late_delivery_risk, 0.0 FROM a
)
