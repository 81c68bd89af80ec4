, ids AS (SELECT unnest(list_distinct(x_ids)) AS id FROM items_r)
SELECT t.topping_name, count(*) AS exclusions_count FROM ids JOIN pizza_toppings t ON ids.id = t.topping_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
