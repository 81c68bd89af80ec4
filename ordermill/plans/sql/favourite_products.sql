, c AS (SELECT customer_id, product_name, count(*) AS order_count FROM priced GROUP BY 1, 2)
SELECT customer_id, product_name, order_count FROM (
  SELECT *, max(order_count) OVER (PARTITION BY customer_id) AS top FROM c) WHERE order_count = top
