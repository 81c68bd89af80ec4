SELECT n.pizza_id, n.pizza_name, string_agg(k.topping_name || ', ', ',' ORDER BY k.topping_id) AS ingredients
FROM recipe_known k JOIN pizza_names n ON k.pizza_id = n.pizza_id GROUP BY 1, 2
