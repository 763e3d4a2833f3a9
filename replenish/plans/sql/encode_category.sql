-- Zero-based category codes in binary name order.
WITH @@include daily_demand_ctes@@
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_code
FROM (SELECT DISTINCT category FROM daily)
