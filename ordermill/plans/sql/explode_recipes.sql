SELECT pizza_id, toppings FROM recipe
