-- Daily quantity of the category with the most order lines.
WITH @@include daily_demand_ctes@@,
top1 AS (SELECT category FROM (SELECT category, count(*) AS n FROM kept GROUP BY 1)
         ORDER BY n DESC, category LIMIT 1)
SELECT category, order_date, quantity FROM daily WHERE category IN (SELECT category FROM top1)
