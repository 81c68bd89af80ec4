SELECT CAST(sum(CASE WHEN p.pizza_id = 1 THEN 12 ELSE 10 END
  + CASE WHEN p.extras IS NULL THEN 0 WHEN p.extras = 4 THEN 2 ELSE 1 END) AS BIGINT) AS updated_money
FROM pairs p LEFT JOIN deliveries d ON p.order_id = d.order_id WHERE d.cancellation IS NULL
