, active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS m FROM customer_orders WHERE order_time IS NOT NULL),
cohorts AS (SELECT customer_id, min(m) AS c FROM active GROUP BY 1)
SELECT c AS cohort_month, CAST((year(m) * 12 + month(m)) - (year(c) * 12 + month(c)) AS INTEGER) AS months_since, count(*) AS customers
FROM active JOIN cohorts USING (customer_id) GROUP BY 1, 2
