SELECT runner_id, count(*) AS successful_orders FROM deliveries WHERE cancellation IS NULL GROUP BY 1
