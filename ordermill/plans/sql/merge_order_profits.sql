, kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pickup_time IS NULL, pickup_time DESC NULLS LAST,
     runner_id DESC NULLS LAST, distance DESC NULLS LAST, duration DESC NULLS LAST, cancellation ASC NULLS FIRST) AS rn
  FROM deliveries) WHERE rn = 1),
fees AS (SELECT record_id, sum(CASE WHEN id = 4 THEN 2 ELSE 1 END) AS f FROM (
   SELECT DISTINCT record_id, id FROM (SELECT record_id, unnest(e_ids) AS id FROM items_r)) u
   JOIN pizza_toppings t ON u.id = t.topping_id GROUP BY 1),
o AS (SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS items,
   sum(CASE WHEN pizza_id IS NULL THEN 0 WHEN pizza_id = 1 THEN 12 ELSE 10 END + coalesce(f, 0)) AS item_value
   FROM items_r LEFT JOIN fees USING (record_id) GROUP BY 1),
p AS (SELECT o.*, k.runner_id, CASE WHEN k.order_id IS NULL THEN 'waiting' WHEN k.cancellation IS NULL THEN 'delivered'
   ELSE 'cancelled' END AS status, coalesce(k.distance, 0) * 0.30 AS pay FROM o LEFT JOIN kept k USING (order_id))
SELECT order_id, customer_id, order_time, items, runner_id, status,
  CASE WHEN status = 'delivered' THEN item_value ELSE 0 END AS revenue,
  CASE WHEN status = 'delivered' THEN pay ELSE 0 END AS courier_pay,
  CASE WHEN status = 'delivered' THEN item_value - pay ELSE 0 END AS profit
FROM p
