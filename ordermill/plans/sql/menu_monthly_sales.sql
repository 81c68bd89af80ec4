SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, product_id, product_name, count(*) AS items,
  CAST(sum(price) AS DECIMAL(22,2)) AS revenue, count(DISTINCT customer_id) AS buyers FROM priced GROUP BY 1, 2, 3
