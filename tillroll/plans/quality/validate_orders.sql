WITH counts AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (id IS NULL) AS id_missing,
        count(id) FILTER (id NOT IN (SELECT id FROM customer_text WHERE id IS NOT NULL)) AS id_unknown,
        count(*) FILTER (order_date IS NULL) AS date_invalid,
        count(*) FILTER (order_date > received_day) AS date_in_future,
        count(*) FILTER (order_status IS NULL) AS status_missing,
        count(*) FILTER (NOT cancelled AND upper(trim(order_status, ' ')) IN ('CANCELLED', 'CANCELED'))
            AS status_variant,
        count(*) FILTER (number IS NULL) AS total_invalid,
        count(rating) FILTER (coalesce(NUMBER(rating), 0) NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS rating_invalid
    FROM sale
)
SELECT rule_name, checked_rows, failed_rows
FROM counts UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE checked_rows)))
