SELECT CAST(sum(CASE WHEN p.pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) AS earned_money
FROM pairs p LEFT JOIN deliveries d ON p.order_id = d.order_id WHERE d.cancellation IS NULL
