SELECT
    delivery_id,
    count(*) AS row_count,
    count(*) - count(known.id) AS unmatched_rows,
    count(*) - count(order_date) AS undated_rows,
    count(*) - count(number) AS zeroed_rows,
    greatest(unmatched_rows, undated_rows, zeroed_rows) > row_count / 2 AS alert
FROM sale LEFT JOIN (SELECT DISTINCT id FROM customer_text) known ON sale.id = known.id
GROUP BY delivery_id
