, sizes AS (SELECT order_id, count(*) AS n, min(order_time) AS t FROM customer_orders GROUP BY 1),
pick AS (SELECT order_id, min(pickup_time) AS pt FROM deliveries WHERE pickup_time IS NOT NULL GROUP BY 1),
o AS (SELECT n AS pizza_count, date_sub('minute', t, pt) AS m FROM sizes JOIN pick USING (order_id))
SELECT pizza_count, (sign(sum(m)) * ((2 * 100 * abs(CAST(sum(m) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 100.0) AS order_prep_time FROM o GROUP BY 1
