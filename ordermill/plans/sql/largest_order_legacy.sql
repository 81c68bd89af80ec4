SELECT customer_id, order_id, count(*) AS pizza_count FROM pairs GROUP BY 1, 2 ORDER BY 3 DESC, 2, 1 LIMIT 1
