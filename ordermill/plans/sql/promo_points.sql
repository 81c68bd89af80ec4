SELECT p.customer_id,
  CAST(sum(p.price * CASE WHEN p.product_id = 1 OR p.order_date <= m.join_date + 6 THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS points
FROM priced p JOIN member_since m ON p.customer_id = m.customer_id
WHERE p.order_date >= m.join_date AND p.order_date <= DATE '2025-01-31' GROUP BY 1
