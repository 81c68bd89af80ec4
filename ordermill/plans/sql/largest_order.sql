SELECT customer_id, order_id, count(*) AS pizza_count FROM items
WHERE order_id IN (SELECT order_id FROM delivered) GROUP BY 1, 2 ORDER BY 3 DESC, 2, 1 LIMIT 1
