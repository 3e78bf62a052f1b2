SELECT *, greatest(customers_at, orders_at) AS ready_at
FROM (
    SELECT folder_id, min(modified_at) AS customers_at FROM landing_files
    WHERE file_name = 'Customers.csv' GROUP BY ALL
)
JOIN (
    SELECT folder_id, min(modified_at) AS orders_at FROM landing_files
    WHERE file_name IN ('Orders.csv', 'Order.csv') GROUP BY ALL
) USING (folder_id)
