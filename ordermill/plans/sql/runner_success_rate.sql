SELECT runner_id, (sign(100 * count(*) FILTER (WHERE cancellation IS NULL)) * ((2 * 10000 * abs(CAST(100 * count(*) FILTER (WHERE cancellation IS NULL) AS HUGEINT)) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT))) / 10000.0) AS percentage
FROM deliveries GROUP BY 1
