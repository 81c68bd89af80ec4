, o AS (SELECT p.order_id, count(*) AS x, date_sub('minute', min(p.order_time), min(d.pickup_time)) AS y
  FROM pairs p JOIN deliveries d ON p.order_id = d.order_id WHERE d.pickup_time IS NOT NULL GROUP BY 1)
SELECT round(corr(x, y), 6) AS pearson_r FROM o
