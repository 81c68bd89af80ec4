, d AS (SELECT * FROM items_r WHERE order_id IN (SELECT order_id FROM delivered)),
cands AS (SELECT record_id, topping_id FROM d JOIN recipe_known k ON d.pizza_id = k.pizza_id
          UNION SELECT record_id, id FROM (SELECT record_id, unnest(e_ids) AS id FROM d) WHERE id IS NOT NULL),
q AS (SELECT t.topping_name AS nm,
        (CASE WHEN EXISTS (SELECT 1 FROM recipe_known k WHERE k.pizza_id = d.pizza_id AND k.topping_id = c.topping_id)
                   AND NOT list_contains(coalesce(d.x_ids, []), c.topping_id) THEN 1 ELSE 0 END)
      + (CASE WHEN list_contains(coalesce(d.e_ids, []), c.topping_id) THEN 1 ELSE 0 END) AS q
      FROM cands c JOIN pizza_toppings t ON c.topping_id = t.topping_id JOIN d ON c.record_id = d.record_id)
SELECT nm AS topping_name, CAST(sum(q) AS BIGINT) AS times_used FROM q GROUP BY 1 HAVING sum(q) > 0
