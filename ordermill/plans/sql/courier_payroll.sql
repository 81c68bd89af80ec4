, merged AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pickup_time IS NULL, pickup_time DESC NULLS LAST,
     runner_id DESC NULLS LAST, distance DESC NULLS LAST, duration DESC NULLS LAST, cancellation ASC NULLS FIRST) AS rn
  FROM deliveries) WHERE rn = 1 AND cancellation IS NULL)
SELECT runner_id, CAST(date_trunc('month', pickup_time) AS DATE) AS pay_month, count(*) AS deliveries, coalesce(sum(distance), 0) AS km,
       CAST(floor(coalesce(sum(distance), 0) * 30 + 0.5) / 100 AS DECIMAL(19,2)) AS pay
FROM merged WHERE order_id IN (SELECT order_id FROM customer_orders) GROUP BY ALL
