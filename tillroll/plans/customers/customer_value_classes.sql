WITH ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS value_rank,
        sum(worth) OVER best_first AS reached,
        sum(worth) OVER () AS all_worth
    FROM (SELECT id, sum(amount) AS total, greatest(total, 0) AS worth FROM kept_sale WHERE id IS NOT NULL GROUP BY id)
    WINDOW best_first AS (ORDER BY total DESC, id)
)
SELECT
    id,
    total::DOUBLE AS order_total,
    value_rank,
    reached::DOUBLE / nullif(all_worth, 0)::DOUBLE AS running_share,
    CASE
        WHEN 100 * (reached - worth) < 80 * all_worth THEN 'A'
        WHEN 100 * (reached - worth) < 95 * all_worth THEN 'B'
        ELSE 'C'
    END AS value_class
FROM ranked
