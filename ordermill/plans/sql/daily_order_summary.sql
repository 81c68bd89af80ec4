, per_order AS (SELECT order_id, min(order_time) AS t, count(*) AS n,
      sum(CASE WHEN pizza_id IS NULL THEN 0 WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS v FROM customer_orders GROUP BY 1),
status AS (SELECT order_id, count(*) AS rows, count(*) FILTER (WHERE cancellation IS NULL) AS ok FROM deliveries GROUP BY 1)
SELECT CAST(t AS DATE) AS order_date, count(*) AS orders, sum(n) AS items,
  count(*) FILTER (WHERE coalesce(ok, 0) > 0) AS delivered_orders,
  count(*) FILTER (WHERE coalesce(rows, 0) > 0 AND coalesce(ok, 0) = 0) AS cancelled_orders,
  CAST(coalesce(sum(v) FILTER (WHERE coalesce(ok, 0) > 0), 0) AS BIGINT) AS revenue
FROM per_order LEFT JOIN status USING (order_id) GROUP BY 1
