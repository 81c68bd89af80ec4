SELECT customer_id, product_name FROM (
  SELECT p.customer_id, p.product_name,
         row_number() OVER (PARTITION BY p.customer_id ORDER BY p.order_date, p.product_id) AS rn
  FROM priced p JOIN member_since m ON p.customer_id = m.customer_id WHERE p.order_date >= m.join_date) WHERE rn = 1
