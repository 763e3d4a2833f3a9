-- Daily demand per category and order date.
WITH @@include daily_demand_ctes@@
SELECT * FROM daily
