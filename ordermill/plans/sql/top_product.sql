SELECT product_name AS most_purchased_item, count(*) AS times_purchased FROM priced GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
