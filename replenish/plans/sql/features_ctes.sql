-- Feature CTE @@name@@ over the daily-shaped CTE @@src@@.
@@name@@ AS (
  SELECT *,
         CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month,
         CAST(day(order_date) AS INTEGER) AS day,
         CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
         CAST(week(order_date) AS INTEGER) AS week_of_year,
         CAST(CASE WHEN isodow(order_date) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         CAST(lag(quantity, 1) OVER w AS DOUBLE) AS lag_1,
         CAST(lag(quantity, 7) OVER w AS DOUBLE) AS lag_7,
         CAST(lag(quantity, 14) OVER w AS DOUBLE) AS lag_14,
         CAST(lag(quantity, 30) OVER w AS DOUBLE) AS lag_30,
         CASE WHEN count(quantity) OVER w7 = 7 THEN avg(quantity) OVER w7 END AS rolling_mean_7,
         CASE WHEN count(quantity) OVER w30 = 30 THEN avg(quantity) OVER w30 END AS rolling_mean_30
  FROM @@src@@
  WINDOW w AS (PARTITION BY category ORDER BY order_date),
         w7 AS (PARTITION BY category ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         w30 AS (PARTITION BY category ORDER BY order_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
