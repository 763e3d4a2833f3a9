-- Ten categories with the most kept order lines.
WITH @@include daily_demand_ctes@@
SELECT CAST(row_number() OVER (ORDER BY n DESC, category) AS INTEGER) AS rank, category,
       CAST(n AS BIGINT) AS order_lines
FROM (SELECT category, count(*) AS n FROM kept GROUP BY 1)
ORDER BY n DESC, category LIMIT 10
