WITH doubtful AS (
    SELECT
        order_datetime,
        received_day,
        count(*) AS orders,
        regexp_replace(trim(order_datetime, ' '), '[ T]\d\d?:\d\d(:\d\d)?$', '') AS day_text,
        regexp_extract(day_text, '^(\d\d?)/(\d\d?)/(?:20)?(\d\d)$', ['a', 'b', 'year']) AS part
    FROM sale WHERE order_date IS NULL OR order_date > received_day GROUP BY order_datetime, received_day
),
reading AS (
    SELECT
        *,
        try_strptime(concat('20', part.year, '/', part.a, '/', part.b), '%Y/%d/%m')::DATE AS day_first,
        try_strptime(regexp_extract(day_text, '^20\d\d-\d\d-\d\d$'), '%Y-%m-%d')::DATE AS year_first,
        try_strptime(concat('20', part.year, '/', part.a, '/', part.b), '%Y/%m/%d')::DATE AS month_first
    FROM doubtful
)
SELECT
    order_datetime,
    received_day,
    orders,
    CASE
        WHEN day_first <= received_day THEN 'day_first'
        WHEN year_first <= received_day THEN 'year_first'
        WHEN month_first <= received_day THEN 'month_first'
    END AS layout,
    CASE layout
        WHEN 'day_first' THEN day_first WHEN 'year_first' THEN year_first WHEN 'month_first' THEN month_first
    END AS repaired_date
FROM reading
