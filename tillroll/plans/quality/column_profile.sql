WITH listed AS (
    SELECT
        'customer_rows' AS table_name,
        unnest(['id', 'full_name', 'address', 'age', 'gender', 'latitude', 'longitude', 'email_adress']) AS column_name
    UNION ALL
    SELECT 'order_rows', unnest([
        'id', 'order_datetime', 'order_status', 'order_total', 'item', 'total_sales', 'order_count', 'rating',
        'average_rating'
    ])
),
cell AS (
    SELECT 'customer_rows' AS table_name, column_name, value
    FROM customer_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_rows', column_name, value
    FROM order_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (delivery_id, received_at))))
),
tally AS (SELECT table_name, column_name, value, count(*) AS uses FROM cell GROUP BY ALL)
SELECT
    table_name,
    column_name,
    coalesce(sum(uses), 0)::BIGINT AS row_count,
    coalesce(sum(uses) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(uses) FILTER (NUMBER(value) IS NOT NULL), 0)::BIGINT AS number_rows,
    count(value) AS distinct_values,
    max(length(value))::INT AS max_length,
    first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(uses) FILTER (value IS NOT NULL), 0) AS top_rows
FROM listed LEFT JOIN tally USING (table_name, column_name)
GROUP BY table_name, column_name
