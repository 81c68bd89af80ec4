, purchased AS (SELECT translate(trim(customer_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer_id, order_date, product_id
              FROM purchases WHERE product_id IN (SELECT product_id FROM menu)),
joined AS (SELECT translate(trim(customer_id), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS customer_id, min(join_date) AS join_date
           FROM members GROUP BY 1),
months AS (SELECT customer_id, unnest(generate_series(date_trunc('month', join_date)::TIMESTAMP, (SELECT max(order_date) FROM purchased)::TIMESTAMP,
                                                      INTERVAL 1 MONTH))::DATE AS month
           FROM joined WHERE join_date <= (SELECT max(order_date) FROM purchased)),
points AS (SELECT customer_id, order_date, price * CASE WHEN product_id = 1 OR order_date < join_date + 7 THEN 20 ELSE 10 END AS points
           FROM purchased JOIN joined USING (customer_id) JOIN menu USING (product_id) WHERE order_date >= join_date)
SELECT customer_id, month, coalesce(sum(points) FILTER (WHERE order_date < month), 0) AS opening_points,
       coalesce(sum(points) FILTER (WHERE order_date >= month), 0) AS earned_points, coalesce(sum(points), 0) AS closing_points
FROM months LEFT JOIN points USING (customer_id) WHERE order_date IS NULL OR order_date < month + INTERVAL 1 MONTH
GROUP BY ALL
UNION ALL
SELECT customer_id, month, 0, 0, 0 FROM months m
WHERE EXISTS (SELECT 1 FROM points p WHERE p.customer_id = m.customer_id)
  AND NOT EXISTS (SELECT 1 FROM points p WHERE p.customer_id = m.customer_id AND order_date < month + INTERVAL 1 MONTH)
