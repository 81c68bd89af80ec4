-- Cleaned working tables over the raw feeds, as DuckDB CTEs.
items AS (
  SELECT order_id, customer_id, pizza_id,
         CASE WHEN lower(trim(exclusions)) IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
         CASE WHEN lower(trim(extras)) IN ('', 'null') THEN NULL ELSE extras END AS extras,
         order_time
  FROM customer_orders),
items_r AS (
  SELECT order_id * 1000 + row_number() OVER (
           PARTITION BY order_id ORDER BY pizza_id NULLS FIRST, exclusions NULLS FIRST, extras NULLS FIRST,
                                           customer_id NULLS FIRST, order_time NULLS FIRST) AS record_id,
         *,
         list_transform(string_split(exclusions, ','), lambda s: TRY_CAST(trim(s) AS INTEGER)) AS x_ids,
         list_transform(string_split(extras, ','), lambda s: TRY_CAST(trim(s) AS INTEGER)) AS e_ids
  FROM items),
pairs_x AS (
  SELECT record_id, order_id, customer_id, pizza_id, unnest(coalesce(x_ids, [NULL::INTEGER])) AS exclusions,
         e_ids, order_time
  FROM items_r),
pairs AS (
  SELECT record_id, order_id, customer_id, pizza_id, exclusions,
         unnest(coalesce(e_ids, [NULL::INTEGER])) AS extras, order_time
  FROM pairs_x),
deliveries AS (
  SELECT order_id, runner_id,
         TRY_STRPTIME(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup_time,
         TRY_CAST(trim(regexp_replace(distance, '[A-Za-z]', '', 'g')) AS DECIMAL(9,2)) AS distance,
         TRY_CAST(trim(regexp_replace(duration, '[A-Za-z]', '', 'g')) AS DECIMAL(9,2)) AS duration,
         CASE WHEN lower(trim(cancellation)) IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
  FROM runner_orders),
delivered AS (SELECT DISTINCT order_id FROM deliveries WHERE cancellation IS NULL),
recipe AS (
  SELECT pizza_id, unnest(list_transform(string_split(toppings, ','), lambda s: TRY_CAST(trim(s) AS INTEGER))) AS toppings
  FROM pizza_recipes),
recipe_known AS (
  SELECT r.pizza_id, t.topping_id, t.topping_name FROM recipe r JOIN pizza_toppings t ON r.toppings = t.topping_id),
member_since AS (SELECT customer_id, min(join_date) AS join_date FROM members GROUP BY customer_id),
priced AS (SELECT p.customer_id, p.order_date, p.product_id, m.product_name, m.price
           FROM purchases p JOIN menu m ON p.product_id = m.product_id)
