-- One overview row per category with three rankings.
WITH @@include daily_demand_ctes@@,
per AS (
  SELECT d.category, l.n_lines, d.n_days, d.total_quantity, d.first_date, d.last_date
  FROM (SELECT category, count(*) AS n_days, SUM(quantity) AS total_quantity,
               min(order_date) AS first_date, max(order_date) AS last_date FROM daily GROUP BY 1) d
  JOIN (SELECT category, count(*) AS n_lines FROM kept GROUP BY 1) l USING (category)
)
SELECT category, CAST(n_lines AS BIGINT) AS n_lines, CAST(n_days AS BIGINT) AS n_days,
       CAST(total_quantity AS BIGINT) AS total_quantity, first_date, last_date,
       CAST(row_number() OVER (ORDER BY n_lines DESC, category) AS INTEGER) AS rank_by_lines,
       CAST(row_number() OVER (ORDER BY total_quantity DESC, category) AS INTEGER) AS rank_by_quantity,
       CAST(row_number() OVER (ORDER BY n_days DESC, category) AS INTEGER) AS rank_by_days
FROM per
