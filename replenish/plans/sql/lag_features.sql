-- Quantity 1, 7, 14 and 30 rows earlier in each series.
WITH @@include daily_demand_ctes@@, @@features daily feat@@
SELECT category, order_date, quantity, lag_1, lag_7, lag_14, lag_30 FROM feat
