SELECT customer_id, CAST(sum(price * CASE WHEN product_id = 1 THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS total_points
FROM priced GROUP BY 1
