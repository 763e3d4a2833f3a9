-- Error of every grid weight on the aligned stand-ins.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@, @@include per_series_split_ctes@@,
@@include stand_in_ctes@@
SELECT category, CAST(weight AS DOUBLE) AS weight, CAST(n_rows AS BIGINT) AS n_rows, mape, wape FROM grid
