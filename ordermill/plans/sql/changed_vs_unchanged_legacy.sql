SELECT p.customer_id,
  count(*) FILTER (WHERE p.exclusions IS NOT NULL OR p.extras IS NOT NULL) AS change_in_pizza,
  count(*) FILTER (WHERE p.exclusions IS NULL AND p.extras IS NULL) AS no_change_in_pizza
FROM pairs p JOIN deliveries d ON p.order_id = d.order_id WHERE d.cancellation IS NULL GROUP BY 1
