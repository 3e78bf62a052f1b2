SELECT
    id, order_datetime, order_status, order_total, item, total_sales, order_count, rating, average_rating, delivery_id,
    concat_ws(
        ',',
        CASE WHEN id IS NULL THEN 'id_missing' WHEN copies IS NULL THEN 'id_unknown' END,
        CASE WHEN copies > 1 THEN 'id_ambiguous' END,
        CASE WHEN order_date IS NULL THEN 'date_invalid' END,
        CASE WHEN number IS NULL THEN 'total_invalid' END
    ) AS reasons
FROM sale LEFT JOIN (SELECT id, count(*) AS copies FROM customer_text GROUP BY id) USING (id)
WHERE reasons <> ''
