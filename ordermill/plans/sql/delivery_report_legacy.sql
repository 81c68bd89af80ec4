SELECT p.customer_id, p.order_id, d.runner_id, min(r.rating) AS rating, p.order_time, d.pickup_time,
  date_sub('minute', p.order_time, d.pickup_time) AS time_betn_order_and_pickup, d.duration,
  round(avg(CASE WHEN d.duration > 0 THEN d.distance * 60 / d.duration END), 1) AS average_speed, count(*) AS pizza_count
FROM pairs p LEFT JOIN deliveries d ON p.order_id = d.order_id JOIN ratings r ON p.order_id = r.order_id
GROUP BY p.customer_id, p.order_id, d.runner_id, p.order_time, d.pickup_time, d.duration
