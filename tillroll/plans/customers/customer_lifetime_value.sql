SELECT
    id,
    count(*) FILTER (NOT cancelled) AS kept_orders,
    count(*) FILTER (cancelled) AS cancelled_orders,
    coalesce(sum(amount) FILTER (NOT cancelled), 0)::DOUBLE AS order_total,
    min(order_date) FILTER (NOT cancelled) AS first_order_date,
    max(order_date) FILTER (NOT cancelled) AS last_order_date
FROM (SELECT DISTINCT id FROM customer_text WHERE id IS NOT NULL) LEFT JOIN sale USING (id)
GROUP BY id
