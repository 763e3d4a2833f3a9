-- Fixed stand-in seasonal coefficients evaluated at held-out dates, floored at zero.
WITH @@include daily_demand_ctes@@, @@include per_series_split_ctes@@,
m AS (SELECT category, AVG(quantity) AS m FROM ps WHERE is_train GROUP BY 1),
p AS (
  SELECT ps.category, ps.order_date, ps.quantity,
         m.m * (1 + 0.1 * sin(2 * pi() * (ps.order_date - DATE '1970-01-01') / 7)
                  + 0.2 * cos(2 * pi() * (ps.order_date - DATE '1970-01-01') / 365.25)) AS raw
  FROM ps JOIN m USING (category) WHERE NOT ps.is_train
)
SELECT category, order_date, quantity, CASE WHEN raw < 0 THEN 0.0 ELSE raw END AS seasonal_pred FROM p
