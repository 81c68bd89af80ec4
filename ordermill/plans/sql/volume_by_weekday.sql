SELECT dayname(order_time) AS day_of_week, count(*) AS volume_of_pizza FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
