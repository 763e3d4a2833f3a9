-- Per-series chronological split of daily demand: CTE ps.
ps_pos AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY order_date) - 1 AS pos,
         count(*) OVER (PARTITION BY category) AS n
  FROM daily
),
ps_cut AS (SELECT category, order_date AS cutoff_date FROM ps_pos WHERE pos = (4 * (n - 1)) // 5),
ps AS (
  SELECT p.category, p.order_date, p.quantity, p.order_date <= c.cutoff_date AS is_train, c.cutoff_date
  FROM ps_pos p JOIN ps_cut c USING (category)
)
