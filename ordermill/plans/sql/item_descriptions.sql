, named AS (SELECT i.*, n.pizza_name FROM items_r i JOIN pizza_names n ON i.pizza_id = n.pizza_id),
xs AS (SELECT record_id, string_agg(nm, ', ' ORDER BY lower(nm), nm) AS x FROM (
   SELECT DISTINCT record_id, t.topping_name AS nm FROM (SELECT record_id, unnest(x_ids) AS id FROM named) u
   JOIN pizza_toppings t ON u.id = t.topping_id) GROUP BY 1),
es AS (SELECT record_id, string_agg(nm, ', ' ORDER BY lower(nm), nm) AS e FROM (
   SELECT DISTINCT record_id, t.topping_name AS nm FROM (SELECT record_id, unnest(e_ids) AS id FROM named) u
   JOIN pizza_toppings t ON u.id = t.topping_id) GROUP BY 1)
SELECT named.record_id, named.order_id, named.customer_id, named.pizza_id,
  named.pizza_name || coalesce(' - Exclude ' || x, '') || coalesce(' - Extra ' || e, '') AS order_description
FROM named LEFT JOIN xs USING (record_id) LEFT JOIN es USING (record_id)
