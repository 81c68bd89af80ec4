SELECT record_id, order_id, customer_id, pizza_id, exclusions, extras, order_time FROM items_r
