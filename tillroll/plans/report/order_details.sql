SELECT id AS customer_id, full_name, age, gender, order_total FROM kept_pair
