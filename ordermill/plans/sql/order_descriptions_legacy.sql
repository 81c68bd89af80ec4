, named AS (SELECT p.*, n.pizza_name FROM pairs p JOIN pizza_names n ON p.pizza_id = n.pizza_id),
xs AS (SELECT order_id, string_agg(nm, ', ' ORDER BY lower(nm), nm) AS x FROM (
   SELECT DISTINCT order_id, t.topping_name AS nm FROM named JOIN pizza_toppings t ON named.exclusions = t.topping_id) GROUP BY 1),
es AS (SELECT order_id, string_agg(nm, ', ' ORDER BY lower(nm), nm) AS e FROM (
   SELECT DISTINCT order_id, t.topping_name AS nm FROM named JOIN pizza_toppings t ON named.extras = t.topping_id) GROUP BY 1)
SELECT named.order_id, named.customer_id, named.pizza_id,
  named.pizza_name || ' ' || coalesce('- Exclude ' || x, '') || ' ' || coalesce('- Extra ' || e, '') AS order_description
FROM named LEFT JOIN xs ON named.order_id = xs.order_id LEFT JOIN es ON named.order_id = es.order_id
