-- Stand-in predictions aligned on category and date.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@, @@include per_series_split_ctes@@,
@@include stand_in_ctes@@
SELECT * FROM aligned
