SELECT DISTINCT customer_id, product_name FROM priced WHERE order_date = (SELECT min(order_date) FROM priced)
