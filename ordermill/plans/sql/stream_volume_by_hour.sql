SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS items, count(DISTINCT order_id) AS orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
