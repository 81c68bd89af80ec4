, firsts AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY 1),
rows AS (SELECT DISTINCT * FROM deliveries WHERE cancellation IS NULL AND pickup_time IS NOT NULL)
SELECT r.runner_id, CAST(date_trunc('week', r.pickup_time) AS DATE) AS week_start, count(DISTINCT r.order_id) AS delivered_orders,
  (sign(sum(date_sub('minute', f.t, r.pickup_time))) * ((2 * 100 * abs(CAST(sum(date_sub('minute', f.t, r.pickup_time)) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 100.0) AS avg_pickup_minutes,
  round(avg(CASE WHEN r.duration > 0 THEN r.distance * 60 / r.duration END), 1) AS avg_speed_kmh
FROM rows r JOIN firsts f ON r.order_id = f.order_id GROUP BY 1, 2
