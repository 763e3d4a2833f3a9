-- A chronological cutoff per category.
WITH @@include daily_demand_ctes@@, @@include per_series_split_ctes@@
SELECT * FROM ps
