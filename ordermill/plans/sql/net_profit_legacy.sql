, j AS (SELECT CASE WHEN p.pizza_id = 1 THEN 12 ELSE 10 END AS price, d.distance
  FROM pairs p JOIN deliveries d ON p.order_id = d.order_id WHERE d.cancellation IS NULL)
SELECT CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue,
  CAST(round(coalesce(sum(distance), 0) * 0.30, 2) AS DECIMAL(38,2)) AS runner_paid,
  CAST(round(coalesce(sum(price), 0) - coalesce(sum(distance), 0) * 0.30, 2) AS DECIMAL(38,2)) AS money_left FROM j
