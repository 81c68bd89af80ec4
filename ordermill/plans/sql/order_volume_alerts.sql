, placed AS (SELECT date_trunc('hour', min(order_time)) AS h FROM customer_orders GROUP BY order_id),
hours AS (SELECT g.h, count(p.h) AS orders FROM (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM placed) g
          LEFT JOIN placed p USING (h) GROUP BY g.h),
judged AS (SELECT a.h, a.orders, median(b.orders) AS expected FROM hours a JOIN hours b
             ON b.h < a.h AND b.h >= a.h - INTERVAL 56 DAYS AND date_diff('hour', b.h, a.h) % 168 = 0
           WHERE a.h >= (SELECT min(h) FROM hours) + INTERVAL 56 DAYS AND a.h < (SELECT max(h) FROM hours) GROUP BY ALL)
SELECT h AS hour_start, orders, expected FROM judged
WHERE abs(orders - expected) > CASE WHEN expected < 1 THEN 5 ELSE 5 * sqrt(expected) END
