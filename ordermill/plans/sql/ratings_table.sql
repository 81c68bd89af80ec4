SELECT order_id, rating FROM ratings
