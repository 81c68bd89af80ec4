SELECT p.pizza_id, count(p.pizza_id) AS delivered_pizzas
FROM pairs p JOIN deliveries d ON p.order_id = d.order_id
WHERE d.cancellation IS NULL AND p.exclusions IS NOT NULL AND p.extras IS NOT NULL GROUP BY 1
