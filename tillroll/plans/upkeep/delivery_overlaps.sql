WITH marked AS (
    SELECT *, first(delivery_id) OVER copies AS first_delivery_id FROM sale
    WINDOW copies AS (
        PARTITION BY
            id, order_datetime, order_status, order_total, item, total_sales, order_count, rating, average_rating
        ORDER BY received_at, delivery_id
    )
)
SELECT
    delivery_id,
    first_delivery_id,
    count(*) AS resent_rows,
    coalesce(sum(amount) FILTER (NOT cancelled), 0)::DOUBLE AS resent_total
FROM marked WHERE delivery_id <> first_delivery_id
GROUP BY ALL
