, o AS (SELECT p.order_id, count(*) AS pizza_count, date_sub('minute', min(p.order_time), min(d.pickup_time)) AS m
  FROM pairs p JOIN deliveries d ON p.order_id = d.order_id WHERE d.pickup_time IS NOT NULL GROUP BY 1)
SELECT pizza_count, min(m) AS order_prep_time FROM o GROUP BY 1
