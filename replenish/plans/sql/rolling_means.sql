-- Mean of the previous 7 and 30 rows, NULL until the frame is full.
WITH @@include daily_demand_ctes@@, @@features daily feat@@
SELECT category, order_date, quantity, rolling_mean_7, rolling_mean_30 FROM feat
