SELECT pizza_id, pizza_name, string_agg(topping_name, ', ' ORDER BY topping_id) AS ingredients FROM (
  SELECT DISTINCT n.pizza_id, n.pizza_name, k.topping_id, k.topping_name
  FROM recipe_known k JOIN pizza_names n ON k.pizza_id = n.pizza_id) GROUP BY 1, 2
