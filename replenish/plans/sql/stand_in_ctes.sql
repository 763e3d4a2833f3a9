-- Stand-in held-out predictions: lag_7 for the trees, the train mean for the seasonal model.
tree_side AS (
  SELECT category, order_date, quantity, lag_7 AS tree_pred FROM ts_split WHERE NOT is_train
),
seasonal_side AS (
  SELECT p.category, p.order_date, p.quantity, m.seasonal_pred
  FROM ps p JOIN (SELECT category, AVG(quantity) AS seasonal_pred FROM ps WHERE is_train GROUP BY 1) m
    USING (category)
  WHERE NOT p.is_train
),
aligned AS (
  SELECT t.category, t.order_date, t.quantity, t.tree_pred, s.seasonal_pred
  FROM tree_side t JOIN seasonal_side s USING (category, order_date)
),
grid AS (
  SELECT category, w AS weight, count(*) AS n_rows,
         100 * AVG(abs(quantity - (w * tree_pred + (1 - w) * seasonal_pred))
                   / greatest(abs(quantity), pow(2, -52))) AS mape,
         100 * SUM(abs(quantity - (w * tree_pred + (1 - w) * seasonal_pred)))
             / nullif(SUM(quantity), 0) AS wape
  FROM aligned, (VALUES (0.0), (0.1), (0.2), (0.3), (0.4), (0.5), (0.6), (0.7)) g(w)
  GROUP BY 1, 2
)
