, merged AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pickup_time IS NULL, pickup_time DESC NULLS LAST,
     runner_id DESC NULLS LAST, distance DESC NULLS LAST, duration DESC NULLS LAST, cancellation ASC NULLS FIRST) AS rn
  FROM deliveries) WHERE rn = 1 AND cancellation IS NULL),
placed AS (SELECT order_id, min(order_time) AS a, count(*) AS n FROM customer_orders GROUP BY order_id),
busy AS (SELECT a, pickup_time AS b, n FROM placed JOIN merged USING (order_id) WHERE pickup_time > a AND pickup_time <= a + INTERVAL 24 HOURS),
parts AS (SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM busy),
-- The load is highest at an instant at which an order comes in, or when the hour begins.
instants AS (SELECT DISTINCT h, greatest(a, h) AS t FROM parts),
loads AS (SELECT i.h, i.t, count(*) AS orders, sum(n) AS items FROM instants i JOIN parts p ON p.h = i.h AND p.a <= i.t AND i.t < p.b GROUP BY ALL)
SELECT h AS hour_start, max(orders) AS peak_orders, max(items) AS peak_items FROM loads GROUP BY h
