-- Mean absolute attribution per input of the fixed one-tree stand-in.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@,
a AS (
  SELECT
    CASE WHEN rolling_mean_30 <= 40 AND lag_7 <= 50 THEN -11.75
         WHEN rolling_mean_30 <= 40 THEN -18.75
         WHEN lag_7 <= 50 THEN 17.625 ELSE 28.125 END AS a_rm30,
    CASE WHEN rolling_mean_30 <= 40 AND lag_7 <= 50 THEN -1.75
         WHEN rolling_mean_30 <= 40 THEN 5.25
         WHEN lag_7 <= 50 THEN -6.125 ELSE 18.375 END AS a_lag7
  FROM ts
),
m AS (
  SELECT 'rolling_mean_30' AS feature, AVG(abs(a_rm30)) AS v FROM a
  UNION ALL SELECT 'lag_7', AVG(abs(a_lag7)) FROM a
  UNION ALL SELECT f, (SELECT AVG(0.0) FROM a) FROM (VALUES ('category_code'), ('day_of_week'), ('is_weekend'), ('month'),
      ('week_of_year'), ('lag_1'), ('lag_14'), ('rolling_mean_7'), ('avg_discount_rate'),
      ('late_delivery_risk')) t(f)
)
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, feature) AS INTEGER) AS rank, feature,
       CAST(v AS DOUBLE) AS mean_abs_attribution
FROM m
