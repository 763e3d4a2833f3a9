-- Training set CTE ts (top 15 by quantity, busy days, features, codes, complete rows) and codes.
top15 AS (
  SELECT category FROM (SELECT category, SUM(quantity) AS t FROM daily GROUP BY 1)
  ORDER BY t DESC, category LIMIT 15
),
busy AS (SELECT * FROM daily WHERE category IN (SELECT category FROM top15) AND quantity >= 15),
@@features busy busy_feat@@,
codes AS (
  SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_code
  FROM (SELECT DISTINCT category FROM busy)
),
ts AS (
  SELECT f.category, f.order_date, f.quantity, f.sales, f.avg_discount_rate, f.late_delivery_risk,
         c.category_code, f.year, f.month, f.day, f.day_of_week, f.week_of_year, f.is_weekend,
         f.lag_1, f.lag_7, f.lag_14, f.lag_30, f.rolling_mean_7, f.rolling_mean_30
  FROM busy_feat f JOIN codes c USING (category)
  WHERE f.quantity IS NOT NULL AND f.day_of_week IS NOT NULL AND f.is_weekend IS NOT NULL
    AND f.month IS NOT NULL AND f.week_of_year IS NOT NULL AND f.lag_1 IS NOT NULL
    AND f.lag_7 IS NOT NULL AND f.lag_14 IS NOT NULL AND f.rolling_mean_7 IS NOT NULL
    AND f.rolling_mean_30 IS NOT NULL AND f.avg_discount_rate IS NOT NULL
    AND f.late_delivery_risk IS NOT NULL
),
ts_n AS (SELECT count(*) AS n FROM ts),
ts_pos AS (SELECT order_date, row_number() OVER (ORDER BY order_date) - 1 AS pos FROM ts),
ts_cut AS (SELECT min(order_date) AS cutoff_date FROM ts_pos, ts_n WHERE pos = (4 * (n - 1)) // 5),
ts_split AS (
  SELECT ts.*, ts.order_date <= ts_cut.cutoff_date AS is_train, ts_cut.cutoff_date FROM ts, ts_cut
)
