, handed AS (SELECT order_id, count(*) FILTER (WHERE cancellation IS NULL) AS done, min(pickup_time) FILTER (WHERE cancellation IS NULL) AS pickup
             FROM deliveries GROUP BY order_id),
placed AS (SELECT order_id, min(order_time) AS order_time, count(*) AS items FROM customer_orders GROUP BY order_id)
SELECT order_id, order_time, items, CASE WHEN done > 0 THEN 'delivered' WHEN done = 0 THEN 'cancelled' ELSE 'waiting' END AS status,
       CAST(trunc(date_diff('microsecond', order_time, pickup) / 60000000.0) AS BIGINT) AS pickup_minutes
FROM placed LEFT JOIN handed USING (order_id)
