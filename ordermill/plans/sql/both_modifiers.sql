SELECT pizza_id, count(*) AS delivered_pizzas FROM items
WHERE order_id IN (SELECT order_id FROM delivered) AND exclusions IS NOT NULL AND extras IS NOT NULL AND pizza_id IS NOT NULL
GROUP BY 1
