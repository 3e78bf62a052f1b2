WITH repeated AS (
    SELECT
        id,
        count(*) AS copies,
        count(DISTINCT customer_text) AS distinct_rows,
        count(DISTINCT [gender]) > 1 AS gender_conflict
    FROM customer_text WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
)
SELECT repeated.*, count(amount) AS kept_orders, coalesce(sum(amount * (copies - 1)), 0)::DOUBLE AS overstated_total
FROM repeated LEFT JOIN kept_sale USING (id)
GROUP BY ALL
