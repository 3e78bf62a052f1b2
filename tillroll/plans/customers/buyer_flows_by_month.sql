WITH visit AS (
    SELECT DISTINCT id, date_trunc('month', order_date) AS month
    FROM kept_sale WHERE id IS NOT NULL AND order_date <= received_day
),
spaced AS (
    SELECT
        month,
        date_diff('month', lag(month) OVER in_order, month) AS since_last,
        date_diff('month', month, lead(month) OVER in_order) AS until_next
    FROM visit WINDOW in_order AS (PARTITION BY id ORDER BY month)
)
SELECT
    strftime(month, '%Y-%m') AS order_month,
    count(*) AS buyers,
    count(*) FILTER (since_last IS NULL) AS new_buyers,
    count(*) FILTER (since_last = 1) AS retained_buyers,
    count(*) FILTER (since_last > 1) AS returned_buyers,
    CASE WHEN month + INTERVAL 2 MONTH <= (SELECT max(received_day) FROM sale)
        THEN count(*) FILTER (until_next IS DISTINCT FROM 1)
    END AS lapsing_buyers
FROM spaced GROUP BY month
