, merged AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pickup_time IS NULL, pickup_time DESC NULLS LAST,
     runner_id DESC NULLS LAST, distance DESC NULLS LAST, duration DESC NULLS LAST, cancellation ASC NULLS FIRST) AS rn
  FROM deliveries) WHERE rn = 1 AND cancellation IS NULL),
gaps AS (SELECT *, coalesce(pickup_time - lag(pickup_time) OVER w >= INTERVAL 4 HOURS, true)::INT AS opens
         FROM merged WHERE pickup_time IS NOT NULL WINDOW w AS (PARTITION BY runner_id ORDER BY pickup_time)),
shifts AS (SELECT *, sum(opens) OVER (PARTITION BY runner_id ORDER BY pickup_time) AS shift FROM gaps)
SELECT runner_id, min(pickup_time) AS shift_start,
       max(pickup_time + to_microseconds(CAST(greatest(coalesce(duration, 0), 0) * 60000000 AS BIGINT))) AS shift_end,
       count(*) AS deliveries, sum(coalesce(distance, 0)) AS km
FROM shifts GROUP BY runner_id, shift
