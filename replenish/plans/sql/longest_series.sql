-- The category with the most active days.
WITH @@include daily_demand_ctes@@
SELECT category, CAST(count(*) AS BIGINT) AS n_days, min(order_date) AS first_date,
       max(order_date) AS last_date
FROM daily GROUP BY 1 ORDER BY n_days DESC, category LIMIT 1
