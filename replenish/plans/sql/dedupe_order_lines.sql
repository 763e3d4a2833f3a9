-- One row per order item, all columns.
SELECT DISTINCT ON (order_item_id) * FROM order_lines ORDER BY order_item_id
