SELECT order_id, runner_id, pickup_time, distance, duration, cancellation FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pickup_time IS NULL, pickup_time DESC NULLS LAST,
     runner_id DESC NULLS LAST, distance DESC NULLS LAST, duration DESC NULLS LAST, cancellation ASC NULLS FIRST) AS rn
  FROM deliveries) WHERE rn = 1
