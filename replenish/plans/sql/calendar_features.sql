-- Calendar fields of each daily row.
WITH @@include daily_demand_ctes@@, @@features daily feat@@
SELECT category, order_date, year, month, day, day_of_week, week_of_year, is_weekend FROM feat
