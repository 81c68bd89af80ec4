, firsts AS (SELECT customer_id, min(order_date) AS d FROM priced GROUP BY customer_id)
SELECT DISTINCT p.customer_id, p.product_name FROM priced p JOIN firsts f ON p.customer_id = f.customer_id AND p.order_date = f.d
