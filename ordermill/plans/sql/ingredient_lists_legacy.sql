, named AS (SELECT i.*, n.pizza_name FROM items_r i JOIN pizza_names n ON i.pizza_id = n.pizza_id),
entries AS (SELECT DISTINCT named.record_id,
   CASE WHEN list_contains(coalesce(e_ids, []), k.topping_id) THEN '2x ' || k.topping_name
        WHEN list_contains(coalesce(x_ids, []), k.topping_id) THEN NULL ELSE k.topping_name END AS entry
   FROM named JOIN recipe_known k ON named.pizza_id = k.pizza_id),
lists AS (SELECT record_id, string_agg(entry, ', ' ORDER BY lower(entry), entry) AS l FROM entries WHERE entry IS NOT NULL GROUP BY 1)
SELECT named.record_id, named.order_id, named.customer_id, named.pizza_id, named.order_time,
  named.pizza_name || ': ' || l AS order_description FROM named JOIN lists USING (record_id)
