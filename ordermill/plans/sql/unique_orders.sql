SELECT count(DISTINCT order_id) AS unique_customer_orders FROM customer_orders
