, money AS (SELECT customer_id, sum(price) AS ts, sum(price * CASE WHEN product_id = 1 THEN 20 ELSE 10 END) AS tp
               FROM priced GROUP BY 1),
visits AS (SELECT customer_id, count(DISTINCT order_date) AS v FROM purchases GROUP BY 1),
firsts AS (SELECT customer_id, min(order_date) AS d FROM priced GROUP BY 1),
first_items AS (SELECT customer_id, list(product_name ORDER BY product_name) AS fi FROM (
  SELECT DISTINCT p.customer_id, p.product_name FROM priced p JOIN firsts f ON p.customer_id = f.customer_id AND p.order_date = f.d)
  GROUP BY 1),
counts AS (SELECT customer_id, product_name, count(*) AS n FROM priced GROUP BY 1, 2),
fav AS (SELECT customer_id, list(product_name ORDER BY product_name) AS fv FROM (
  SELECT *, max(n) OVER (PARTITION BY customer_id) AS top FROM counts) WHERE n = top GROUP BY 1),
everyone AS (SELECT customer_id FROM purchases UNION SELECT customer_id FROM members)
SELECT e.customer_id, CAST(coalesce(ts, 0) AS DECIMAL(22,2)) AS total_sales, coalesce(v, 0) AS visit_days,
       CAST(coalesce(tp, 0) AS DECIMAL(38,2)) AS total_points, s.join_date,
       coalesce(fi, []) AS first_items, coalesce(fv, []) AS favourite_items
FROM everyone e LEFT JOIN money USING (customer_id) LEFT JOIN visits USING (customer_id)
LEFT JOIN member_since s USING (customer_id) LEFT JOIN first_items USING (customer_id) LEFT JOIN fav USING (customer_id)
