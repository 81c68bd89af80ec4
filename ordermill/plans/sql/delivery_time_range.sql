SELECT CAST(max(duration) - min(duration) AS DECIMAL(10,2)) AS difference FROM deliveries
