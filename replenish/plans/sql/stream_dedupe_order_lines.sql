-- One row per order item with the streamed column set.
SELECT order_item_id, order_id, order_ts, category_id, category_name, quantity, sales, discount_rate,
       late_delivery_risk, order_status, ingest_ts
FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines ORDER BY order_item_id)
