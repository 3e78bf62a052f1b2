SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM order_text
