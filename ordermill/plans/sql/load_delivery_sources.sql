SELECT 'runners' AS table_name, count(*) AS row_count FROM runners UNION ALL SELECT 'customer_orders' AS table_name, count(*) AS row_count FROM customer_orders UNION ALL SELECT 'runner_orders' AS table_name, count(*) AS row_count FROM runner_orders UNION ALL SELECT 'pizza_names' AS table_name, count(*) AS row_count FROM pizza_names UNION ALL SELECT 'pizza_recipes' AS table_name, count(*) AS row_count FROM pizza_recipes UNION ALL SELECT 'pizza_toppings' AS table_name, count(*) AS row_count FROM pizza_toppings UNION ALL SELECT 'ratings' AS table_name, count(*) AS row_count FROM ratings
