SELECT * FROM order_text
QUALIFY delivery_id = first(delivery_id) OVER (
    PARTITION BY id, order_datetime, order_status, order_total, item, total_sales, order_count, rating, average_rating
    ORDER BY received_at, delivery_id
)
