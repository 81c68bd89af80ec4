SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, count(*) AS volume_of_pizza FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
