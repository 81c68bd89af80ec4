, o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS n FROM customer_orders GROUP BY 1),
v AS (SELECT order_id, min(rating) AS rating FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY 1),
d AS (SELECT DISTINCT * FROM deliveries WHERE cancellation IS NULL)
SELECT o.customer_id, d.order_id, d.runner_id, v.rating, o.order_time, d.pickup_time,
  date_sub('minute', o.order_time, d.pickup_time) AS time_betn_order_and_pickup, d.duration,
  round(CASE WHEN d.duration > 0 THEN d.distance * 60 / d.duration END, 1) AS average_speed, o.n AS pizza_count
FROM d JOIN o ON d.order_id = o.order_id JOIN v ON d.order_id = v.order_id
