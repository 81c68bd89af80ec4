SELECT p.customer_id, p.order_date, p.product_name, p.price,
  CASE WHEN m.join_date IS NOT NULL AND p.order_date >= m.join_date THEN 'Y' ELSE 'N' END AS member
FROM priced p LEFT JOIN member_since m ON p.customer_id = m.customer_id
