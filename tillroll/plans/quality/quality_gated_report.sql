WITH verdict AS (
    SELECT
        delivery_id,
        2 * greatest(
            count(*) FILTER (known.id IS NULL), count(*) FILTER (order_date IS NULL), count(*) FILTER (number IS NULL)
        ) > count(*) AS held
    FROM sale LEFT JOIN (SELECT DISTINCT id FROM customer_text) known ON sale.id = known.id GROUP BY delivery_id
),
judged AS (
    SELECT
        *,
        delivery_id <> first_value(delivery_id) OVER (
            PARTITION BY held, id, order_datetime, order_status, order_total, item, total_sales, order_count, rating,
                average_rating
            ORDER BY received_at, delivery_id
        ) AS resent
    FROM sale JOIN verdict USING (delivery_id)
)
SELECT
    gender,
    coalesce(sum(amount) FILTER (NOT held AND NOT resent), 0)::DOUBLE AS published_total,
    coalesce(sum(amount) FILTER (held), 0)::DOUBLE AS held_total,
    coalesce(sum(amount) FILTER (NOT held AND resent), 0)::DOUBLE AS resent_total
FROM judged JOIN customer_text USING (id) WHERE NOT cancelled GROUP BY gender
