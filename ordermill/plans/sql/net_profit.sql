, rev AS (SELECT coalesce(sum(CASE WHEN pizza_id IS NULL THEN 0 WHEN pizza_id = 1 THEN 12 ELSE 10 END), 0) AS r
  FROM items WHERE order_id IN (SELECT order_id FROM delivered)),
km AS (SELECT coalesce(sum(distance), 0) AS k FROM (SELECT DISTINCT * FROM deliveries
  WHERE cancellation IS NULL AND distance IS NOT NULL AND order_id IN (SELECT order_id FROM customer_orders)))
SELECT CAST(r AS BIGINT) AS revenue, CAST(round(k * 0.30, 2) AS DECIMAL(38,2)) AS runner_paid,
  CAST(round(r - k * 0.30, 2) AS DECIMAL(38,2)) AS money_left FROM rev, km
