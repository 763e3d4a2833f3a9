-- Categories in binary order with their position.
WITH @@include daily_demand_ctes@@
SELECT CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS position, category
FROM (SELECT DISTINCT category FROM daily)
