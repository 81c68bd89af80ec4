, oc AS (SELECT DISTINCT order_id, customer_id FROM customer_orders),
rows AS (SELECT DISTINCT * FROM deliveries WHERE distance IS NOT NULL)
SELECT oc.customer_id, (sign(sum(r.distance * 100)) * ((2 * 100 * abs(CAST(sum(r.distance * 100) AS HUGEINT)) + CAST(count(*) * 100 AS HUGEINT)) // (2 * CAST(count(*) * 100 AS HUGEINT))) / 100.0) AS avg_distance
FROM rows r JOIN oc ON r.order_id = oc.order_id GROUP BY 1
