SELECT dayname(order_time) AS day_of_week, count(*) AS volume_of_pizza FROM pairs WHERE order_time IS NOT NULL GROUP BY 1
