SELECT p.customer_id, count(*) AS total_item, CAST(sum(p.price) AS DECIMAL(22,2)) AS amount
FROM priced p JOIN member_since m ON p.customer_id = m.customer_id WHERE p.order_date < m.join_date GROUP BY 1
