, firsts AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY 1),
j AS (SELECT d.runner_id, date_sub('minute', f.t, d.pickup_time) AS m
  FROM (SELECT DISTINCT * FROM deliveries WHERE pickup_time IS NOT NULL) d JOIN firsts f ON d.order_id = f.order_id)
SELECT runner_id, (sign(sum(m)) * ((2 * 100 * abs(CAST(sum(m) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 100.0) AS avg_arrive_time_to_hq FROM j GROUP BY 1
