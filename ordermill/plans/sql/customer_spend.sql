SELECT customer_id, CAST(sum(price) AS DECIMAL(22,2)) AS total_sales FROM priced GROUP BY customer_id
