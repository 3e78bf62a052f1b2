WITH delivery AS (
    SELECT
        delivery_id,
        min(received_at) AS first_received_at,
        count(*) AS row_count,
        list_sort(list(
            [id, order_datetime, order_status, order_total, item, total_sales, order_count, rating, average_rating]
        )) AS content
    FROM order_text GROUP BY delivery_id
)
SELECT
    delivery_id,
    first(delivery_id) OVER (PARTITION BY content ORDER BY first_received_at, delivery_id) AS original_delivery_id,
    row_count
FROM delivery
QUALIFY delivery_id <> original_delivery_id
