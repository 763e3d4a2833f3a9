-- Mean daily quantity per category and month over the training rows.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@
SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_days, AVG(quantity) AS mean_quantity
FROM ts GROUP BY 1, 2
