-- Each category's latest complete feature row over its full history.
WITH @@include daily_demand_ctes@@, @@features daily feat@@,
complete AS (
  SELECT category, order_date, quantity, day_of_week, is_weekend, month, week_of_year,
         lag_1, lag_7, lag_14, rolling_mean_7, rolling_mean_30,
         COALESCE(avg_discount_rate, 0.0) AS avg_discount_rate,
         COALESCE(late_delivery_risk, 0.0) AS late_delivery_risk,
         row_number() OVER (PARTITION BY category ORDER BY order_date DESC) AS rn
  FROM feat
  WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL AND lag_14 IS NOT NULL
    AND rolling_mean_7 IS NOT NULL AND rolling_mean_30 IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM complete WHERE rn = 1
