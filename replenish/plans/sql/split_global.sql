-- One chronological cutoff for the whole training set.
WITH @@include daily_demand_ctes@@, @@include training_set_ctes@@
SELECT category, order_date, quantity, is_train, cutoff_date FROM ts_split
