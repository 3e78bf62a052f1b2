WITH orphan AS (
    SELECT id, count(*) AS kept_orders, sum(amount)::DOUBLE AS order_total
    FROM kept_sale ANTI JOIN customer_text USING (id) WHERE id IS NOT NULL GROUP BY id
)
SELECT orphan.*, min(known.id) AS suggested_id
FROM orphan LEFT JOIN customer_text known
    ON nullif(ltrim(regexp_replace(trim(orphan.id, ' '), '\.0$', ''), '0'), '')
        = ltrim(regexp_replace(trim(known.id, ' '), '\.0$', ''), '0')
GROUP BY ALL
