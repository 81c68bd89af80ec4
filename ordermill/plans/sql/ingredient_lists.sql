, named AS (SELECT i.*, n.pizza_name FROM items_r i JOIN pizza_names n ON i.pizza_id = n.pizza_id),
cands AS (SELECT record_id, topping_id FROM named JOIN recipe_known k ON named.pizza_id = k.pizza_id
          UNION SELECT record_id, id FROM (SELECT record_id, unnest(e_ids) AS id FROM named) WHERE id IS NOT NULL),
q AS (SELECT c.record_id, t.topping_name AS nm,
        (CASE WHEN EXISTS (SELECT 1 FROM recipe_known k WHERE k.pizza_id = named.pizza_id AND k.topping_id = c.topping_id)
                   AND NOT list_contains(coalesce(named.x_ids, []), c.topping_id) THEN 1 ELSE 0 END)
      + (CASE WHEN list_contains(coalesce(named.e_ids, []), c.topping_id) THEN 1 ELSE 0 END) AS q
      FROM cands c JOIN pizza_toppings t ON c.topping_id = t.topping_id JOIN named ON c.record_id = named.record_id),
lists AS (SELECT record_id, string_agg(CASE WHEN q = 2 THEN '2x' || nm ELSE nm END, ', ' ORDER BY lower(nm), nm) AS l
          FROM q WHERE q > 0 GROUP BY 1)
SELECT named.record_id, named.order_id, named.customer_id, named.pizza_id, named.order_time,
  named.pizza_name || ': ' || l AS order_description FROM named JOIN lists USING (record_id)
