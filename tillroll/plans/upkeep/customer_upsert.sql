WITH latest AS (
    SELECT * EXCLUDE (delivery_id, line_no, received_at) FROM update_text WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, delivery_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS origin FROM customer_text ANTI JOIN latest USING (id)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN customer_text USING (id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN customer_text USING (id)
