, rows AS (SELECT DISTINCT * FROM deliveries),
counts AS (SELECT runner_id, count(*) AS assigned, count(*) FILTER (WHERE cancellation IS NULL) AS ok,
   round(avg(CASE WHEN cancellation IS NULL AND duration > 0 THEN distance * 60 / duration END), 1) AS kmh FROM rows GROUP BY 1),
firsts AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY 1),
pick AS (SELECT r.runner_id, (sign(sum(date_sub('minute', f.t, r.pickup_time))) * ((2 * 100 * abs(CAST(sum(date_sub('minute', f.t, r.pickup_time)) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 100.0) AS pm
   FROM rows r JOIN firsts f ON r.order_id = f.order_id WHERE r.pickup_time IS NOT NULL GROUP BY 1),
valid AS (SELECT DISTINCT order_id, rating FROM ratings WHERE rating BETWEEN 1 AND 5),
rated AS (SELECT d.runner_id, (sign(sum(v.rating)) * ((2 * 100 * abs(CAST(sum(v.rating) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 100.0) AS ar
   FROM (SELECT DISTINCT order_id, runner_id FROM rows WHERE cancellation IS NULL) d JOIN valid v ON d.order_id = v.order_id GROUP BY 1)
SELECT r.runner_id, r.registration_date, coalesce(assigned, 0) AS assigned, coalesce(ok, 0) AS delivered,
  CASE WHEN coalesce(assigned, 0) > 0 THEN (sign(100 * ok) * ((2 * 100 * abs(CAST(100 * ok AS HUGEINT)) + CAST(assigned AS HUGEINT)) // (2 * CAST(assigned AS HUGEINT))) / 100.0) END AS success_pct,
  pm AS avg_pickup_minutes, kmh AS avg_speed_kmh, ar AS avg_rating
FROM runners r LEFT JOIN counts USING (runner_id) LEFT JOIN pick USING (runner_id) LEFT JOIN rated USING (runner_id)
