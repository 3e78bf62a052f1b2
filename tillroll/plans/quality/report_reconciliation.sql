WITH matched AS (SELECT number, amount FROM kept_sale SEMI JOIN buyer USING (id)),
counted AS (
    SELECT 'loaded' AS stage, number, amount FROM sale
    UNION ALL SELECT 'cancelled', number, amount FROM sale WHERE cancelled
    UNION ALL SELECT 'id_missing', number, amount FROM kept_sale WHERE id IS NULL
    UNION ALL SELECT 'id_unknown', number, amount FROM kept_sale ANTI JOIN buyer USING (id) WHERE id IS NOT NULL
    UNION ALL SELECT 'matched', * FROM matched
    UNION ALL SELECT 'multiplied', * FROM (SELECT number, amount FROM kept_pair EXCEPT ALL SELECT * FROM matched)
    UNION ALL SELECT 'reported', number, amount FROM kept_pair
)
SELECT
    stage,
    count(amount) AS row_count,
    count(amount) - count(number) AS zeroed_rows,
    coalesce(sum(amount), 0)::DOUBLE AS order_total
FROM unnest(['loaded', 'cancelled', 'id_missing', 'id_unknown', 'matched', 'multiplied', 'reported']) stages(stage)
LEFT JOIN counted USING (stage)
GROUP BY stage
