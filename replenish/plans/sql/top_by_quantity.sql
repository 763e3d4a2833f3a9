-- Fifteen categories with the largest total quantity.
WITH @@include daily_demand_ctes@@
SELECT CAST(row_number() OVER (ORDER BY t DESC, category) AS INTEGER) AS rank, category,
       CAST(t AS BIGINT) AS total_quantity
FROM (SELECT category, SUM(quantity) AS t FROM daily GROUP BY 1)
ORDER BY t DESC, category LIMIT 15
