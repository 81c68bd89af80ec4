SELECT pizza_id, count(*) AS no_of_pizzas FROM pairs GROUP BY 1
