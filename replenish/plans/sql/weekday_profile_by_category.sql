-- Active days, mean and median quantity per category and weekday.
WITH @@include daily_demand_ctes@@
SELECT category, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
       CAST(count(*) AS BIGINT) AS n_days, AVG(quantity) AS mean_quantity,
       CAST(quantile_cont(quantity, 0.5) AS DOUBLE) AS median_quantity
FROM daily GROUP BY 1, 2
