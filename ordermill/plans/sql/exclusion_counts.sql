SELECT t.topping_name, count(*) AS exclusions_count FROM pairs p JOIN pizza_toppings t ON p.exclusions = t.topping_id GROUP BY 1
