SELECT customer_id,
  count(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS change_in_pizza,
  count(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS no_change_in_pizza
FROM items WHERE order_id IN (SELECT order_id FROM delivered) GROUP BY 1
