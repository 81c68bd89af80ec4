SELECT pizza_id, count(*) AS no_of_pizzas FROM items WHERE order_id IN (SELECT order_id FROM delivered) GROUP BY 1
