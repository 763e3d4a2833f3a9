-- Best blend weight per category beside each model's own error.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@, @@include per_series_split_ctes@@,
@@include stand_in_ctes@@,
cats AS (SELECT category FROM tree_side UNION SELECT category FROM seasonal_side),
mins AS (SELECT category, min(wape) AS best_wape FROM grid GROUP BY 1),
best AS (
  SELECT g.category, m.best_wape, min(g.weight) AS best_weight
  FROM grid g JOIN mins m USING (category)
  WHERE g.wape <= m.best_wape + 1e-9 * abs(m.best_wape)
  GROUP BY 1, 2
),
own AS (
  SELECT category, count(*) AS n_rows,
         100 * SUM(abs(quantity - tree_pred)) / nullif(SUM(quantity), 0) AS tree_wape,
         100 * SUM(abs(quantity - seasonal_pred)) / nullif(SUM(quantity), 0) AS seasonal_wape
  FROM aligned GROUP BY 1
)
SELECT c.category,
       CASE WHEN b.best_wape IS NOT NULL THEN 'ok' ELSE 'no_overlap' END AS status,
       CAST(CASE WHEN b.best_wape IS NOT NULL THEN o.n_rows END AS BIGINT) AS n_rows,
       CAST(CASE WHEN b.best_wape IS NOT NULL THEN b.best_weight END AS DOUBLE) AS best_weight,
       b.best_wape,
       CASE WHEN b.best_wape IS NOT NULL THEN o.tree_wape END AS tree_wape,
       CASE WHEN b.best_wape IS NOT NULL THEN o.seasonal_wape END AS seasonal_wape
FROM cats c LEFT JOIN own o USING (category) LEFT JOIN best b USING (category)
