-- Top fifteen categories by total quantity of kept lines (exact totals).
WITH @@include daily_demand_ctes@@
SELECT CAST(row_number() OVER (ORDER BY t DESC, category) AS INTEGER) AS rank, category,
       CAST(t AS BIGINT) AS est_quantity
FROM (SELECT category, SUM(quantity) AS t FROM kept GROUP BY 1)
ORDER BY t DESC, category LIMIT 15
