WITH summary AS (
    SELECT id, (DATE '2025-01-01' - max(order_date))::INT AS recency_days, count(*) AS kept_orders, sum(amount) AS total
    FROM kept_sale WHERE id IS NOT NULL AND order_date < DATE '2025-01-01' GROUP BY id
)
SELECT
    id,
    recency_days,
    kept_orders,
    total::DOUBLE AS order_total,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY kept_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER ())::INT AS value_score
FROM summary
