SELECT
    id,
    order_total,
    delivery_id,
    received_at,
    CASE
        WHEN arrived_at <= received_at THEN 'known'
        WHEN arrived_at <= received_at + INTERVAL 168 HOUR THEN 'waited'
        ELSE 'expired'
    END AS outcome,
    CASE outcome WHEN 'known' THEN received_at WHEN 'waited' THEN arrived_at END AS released_at
FROM kept_sale
ANTI JOIN customer_text USING (id)
LEFT JOIN (SELECT id, min(received_at) AS arrived_at FROM update_text GROUP BY id) USING (id)
WHERE id IS NOT NULL
