SELECT t.topping_name, count(*) AS times_added FROM pairs p JOIN pizza_toppings t ON p.extras = t.topping_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
