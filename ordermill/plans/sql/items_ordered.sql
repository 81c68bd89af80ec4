SELECT count(pizza_id) AS total_pizza_orderd FROM customer_orders
