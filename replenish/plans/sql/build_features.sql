-- The full feature table.
WITH @@include daily_demand_ctes@@, @@features daily feat@@
SELECT category, order_date, quantity, sales, avg_discount_rate, late_delivery_risk, year, month, day,
       day_of_week, week_of_year, is_weekend, lag_1, lag_7, lag_14, lag_30, rolling_mean_7, rolling_mean_30
FROM feat
