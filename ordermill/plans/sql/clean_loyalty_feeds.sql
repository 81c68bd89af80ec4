, purchased AS (SELECT translate(trim(customer_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer_id, order_date, product_id
              FROM purchases WHERE product_id IN (SELECT product_id FROM menu))
SELECT * FROM purchased
