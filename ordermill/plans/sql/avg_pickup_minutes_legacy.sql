, j AS (SELECT d.runner_id, date_sub('minute', p.order_time, d.pickup_time) AS m
  FROM pairs p JOIN deliveries d ON p.order_id = d.order_id WHERE d.pickup_time IS NOT NULL)
SELECT runner_id, (sign(sum(m)) * ((2 * 100 * abs(CAST(sum(m) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 100.0) AS avg_arrive_time_to_hq FROM j GROUP BY 1
