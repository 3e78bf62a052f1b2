WITH marked AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY id ORDER BY order_date) > 30 AS after_gap
    FROM kept_sale WHERE id IS NOT NULL AND order_date IS NOT NULL
)
SELECT
    id,
    min(order_date) AS first_date,
    max(order_date) AS last_date,
    count(*) AS kept_orders,
    sum(amount)::DOUBLE AS order_total
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY order_date) AS spell FROM marked)
GROUP BY id, spell
