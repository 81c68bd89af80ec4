SELECT customer_id, count(*) FILTER (WHERE pizza_id = 1) AS product_1_count,
  count(*) FILTER (WHERE pizza_id = 2) AS product_2_count FROM customer_orders GROUP BY 1
