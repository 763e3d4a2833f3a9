-- Rows the tree model learns from.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@
SELECT * FROM ts
