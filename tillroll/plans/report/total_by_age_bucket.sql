SELECT position, label AS age_bucket, order_total FROM age_bar
