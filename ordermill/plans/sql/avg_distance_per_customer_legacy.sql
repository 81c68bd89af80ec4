SELECT p.customer_id,
  CASE WHEN count(d.distance) > 0 THEN (sign(sum(d.distance * 100)) * ((2 * 100 * abs(CAST(sum(d.distance * 100) AS HUGEINT)) + CAST(count(d.distance) * 100 AS HUGEINT)) // (2 * CAST(count(d.distance) * 100 AS HUGEINT))) / 100.0) END AS avg_distance
FROM pairs p JOIN deliveries d ON p.order_id = d.order_id GROUP BY 1
