WITH change AS (
    SELECT id, gender, received_at AS changed_at FROM update_text
    QUALIFY row_number() OVER (PARTITION BY id, received_at ORDER BY delivery_id DESC, line_no DESC) = 1
),
validity AS (SELECT *, lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at) AS replaced_at FROM change),
timed AS (
    SELECT kept_sale.id, amount, gender, changed_at
    FROM kept_sale LEFT JOIN validity
        ON kept_sale.id = validity.id AND changed_at <= received_at AND received_at < coalesce(replaced_at, 'infinity')
)
SELECT gender, count(*) AS kept_pairs, sum(amount)::DOUBLE AS order_total
FROM (
    SELECT gender, amount FROM timed WHERE changed_at IS NOT NULL
    UNION ALL
    SELECT customer_text.gender, amount FROM timed JOIN customer_text USING (id) WHERE changed_at IS NULL
)
GROUP BY gender
