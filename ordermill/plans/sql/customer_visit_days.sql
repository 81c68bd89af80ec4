SELECT customer_id, count(DISTINCT order_date) AS no_of_days_visited FROM purchases GROUP BY customer_id
