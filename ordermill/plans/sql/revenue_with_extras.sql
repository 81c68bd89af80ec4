, d AS (SELECT * FROM items_r WHERE order_id IN (SELECT order_id FROM delivered)),
fees AS (SELECT record_id, sum(CASE WHEN id = 4 THEN 2 ELSE 1 END) AS f FROM (
   SELECT DISTINCT record_id, id FROM (SELECT record_id, unnest(e_ids) AS id FROM d)) u
   JOIN pizza_toppings t ON u.id = t.topping_id GROUP BY 1)
SELECT CAST(coalesce(sum(CASE WHEN pizza_id IS NULL THEN 0 WHEN pizza_id = 1 THEN 12 ELSE 10 END + coalesce(f, 0)), 0) AS BIGINT) AS updated_money
FROM d LEFT JOIN fees USING (record_id)
