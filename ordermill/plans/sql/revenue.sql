SELECT CAST(coalesce(sum(CASE WHEN pizza_id IS NULL THEN 0 WHEN pizza_id = 1 THEN 12 ELSE 10 END), 0) AS BIGINT) AS earned_money
FROM items WHERE order_id IN (SELECT order_id FROM delivered)
