WITH latest AS (
    SELECT id, gender, trunc(NUMBER(age)) AS years FROM update_text WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1
),
current_buyer AS (
    SELECT id, gender, age_bucket FROM buyer ANTI JOIN latest USING (id)
    UNION ALL SELECT id, gender, age_bucket FROM latest LEFT JOIN bucket ON years BETWEEN lowest AND highest
)
SELECT gender, coalesce(age_bucket, 'unknown') AS age_bucket, count(*) AS kept_pairs, sum(amount)::DOUBLE AS order_total
FROM kept_sale JOIN current_buyer USING (id) GROUP BY ALL
