-- Box-plot figures of daily quantity per weekday.
WITH @@include daily_demand_ctes@@,
d AS (SELECT CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week, quantity FROM daily),
q AS (
  SELECT day_of_week, count(*) AS n_rows,
         quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.5) AS median,
         quantile_cont(quantity, 0.75) AS q3
  FROM d GROUP BY 1
)
SELECT q.day_of_week, CAST(q.n_rows AS BIGINT) AS n_rows, CAST(q.q1 AS DOUBLE) AS q1,
       CAST(q.median AS DOUBLE) AS median, CAST(q.q3 AS DOUBLE) AS q3,
       CAST(min(CASE WHEN d.quantity >= q.q1 - 1.5 * (q.q3 - q.q1) THEN d.quantity END) AS BIGINT) AS lower_whisker,
       CAST(max(CASE WHEN d.quantity <= q.q3 + 1.5 * (q.q3 - q.q1) THEN d.quantity END) AS BIGINT) AS upper_whisker,
       CAST(count(CASE WHEN d.quantity < q.q1 - 1.5 * (q.q3 - q.q1)
                         OR d.quantity > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 END) AS BIGINT) AS outliers
FROM d JOIN q USING (day_of_week)
GROUP BY q.day_of_week, q.n_rows, q.q1, q.median, q.q3
