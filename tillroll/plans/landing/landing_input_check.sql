WITH folder AS (
    SELECT
        folder_id,
        min(file_id) FILTER (file_name = 'Customers.csv') AS customers_file_id,
        min(file_id) FILTER (file_name = 'Orders.csv') AS preferred,
        min(file_id) FILTER (file_name = 'Order.csv') AS fallback,
        count(*) AS files
    FROM landing_files GROUP BY folder_id
)
SELECT
    folder_id,
    customers_file_id,
    coalesce(preferred, fallback) AS orders_file_id,
    CASE WHEN preferred IS NOT NULL THEN 'Orders.csv' WHEN fallback IS NOT NULL THEN 'Order.csv' END
        AS orders_file_name,
    customers_file_id IS NOT NULL AND orders_file_id IS NOT NULL AS ready,
    files - list_count([customers_file_id, orders_file_id]) AS ignored_files
FROM folder
