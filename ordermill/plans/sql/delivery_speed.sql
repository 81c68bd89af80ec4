, oc AS (SELECT DISTINCT order_id, customer_id FROM customer_orders),
rows AS (SELECT DISTINCT * FROM deliveries WHERE distance IS NOT NULL),
s AS (SELECT order_id, runner_id, avg(CASE WHEN duration <> 0 THEN distance * 1000 / (duration * 60) END) AS v FROM rows GROUP BY 1, 2)
SELECT oc.customer_id, s.runner_id, s.order_id, round(v, 2) AS avg_speed_m_per_s FROM s JOIN oc ON s.order_id = oc.order_id
