, sizes AS (SELECT order_id, count(*) AS x, min(order_time) AS t FROM customer_orders GROUP BY 1),
pick AS (SELECT order_id, min(pickup_time) AS pt FROM deliveries WHERE pickup_time IS NOT NULL GROUP BY 1),
o AS (SELECT x, date_sub('minute', t, pt) AS y FROM sizes JOIN pick USING (order_id))
SELECT round(corr(x, y), 6) AS pearson_r FROM o
