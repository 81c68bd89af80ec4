, co AS (SELECT *,
     list_transform(string_split(CASE WHEN lower(trim(exclusions)) IN ('', 'null') THEN NULL ELSE exclusions END, ','), lambda s: TRY_CAST(trim(s) AS INTEGER)) AS xl,
     list_transform(string_split(CASE WHEN lower(trim(extras)) IN ('', 'null') THEN NULL ELSE extras END, ','), lambda s: TRY_CAST(trim(s) AS INTEGER)) AS el
   FROM customer_orders),
known AS (SELECT list(topping_id) AS k FROM pizza_toppings),
checks AS (
  SELECT 'customer_orders' AS table_name, 'missing_marker' AS check_name,
     count(*) FILTER (WHERE lower(trim(exclusions)) IN ('', 'null') OR lower(trim(extras)) IN ('', 'null')) AS bad_rows FROM co
  UNION ALL SELECT 'customer_orders', 'bad_list_element',
     count(*) FILTER (WHERE coalesce(list_count(xl) < len(xl), false) OR coalesce(list_count(el) < len(el), false)) FROM co
  UNION ALL SELECT 'customer_orders', 'unknown_topping',
     count(*) FILTER (WHERE coalesce(len(list_filter(xl, lambda v: v IS NOT NULL AND NOT list_contains(k, v))) > 0, false)
                         OR coalesce(len(list_filter(el, lambda v: v IS NOT NULL AND NOT list_contains(k, v))) > 0, false)) FROM co, known
  UNION ALL SELECT 'customer_orders', 'unknown_product',
     count(*) FILTER (WHERE pizza_id IS NULL OR pizza_id NOT IN (SELECT pizza_id FROM pizza_names)) FROM customer_orders
  UNION ALL SELECT 'runner_orders', 'bad_distance',
     count(*) FILTER (WHERE distance IS NOT NULL AND distance <> 'null' AND TRY_CAST(trim(regexp_replace(distance, '[A-Za-z]', '', 'g')) AS DECIMAL(9,2)) IS NULL) FROM runner_orders
  UNION ALL SELECT 'runner_orders', 'bad_duration',
     count(*) FILTER (WHERE duration IS NOT NULL AND duration <> 'null' AND TRY_CAST(trim(regexp_replace(duration, '[A-Za-z]', '', 'g')) AS DECIMAL(9,2)) IS NULL) FROM runner_orders
  UNION ALL SELECT 'runner_orders', 'repeated_row', (SELECT count(*) FROM runner_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM runner_orders))
  UNION ALL SELECT 'runner_orders', 'orphan_order',
     count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM customer_orders)) FROM runner_orders
  UNION ALL SELECT 'ratings', 'bad_rating', count(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) FROM ratings)
SELECT table_name, check_name, CAST(bad_rows AS BIGINT) AS bad_rows FROM checks
