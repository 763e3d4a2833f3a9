-- Every raw row as a typed line.
SELECT order_item_id, category_name AS category,
       CASE WHEN regexp_full_match(order_ts, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
            THEN try_strptime(order_ts, '%m/%d/%Y %H:%M') END AS order_ts,
       quantity, sales, discount_rate, late_delivery_risk AS late_flag
FROM order_lines
