WITH visit AS (
    SELECT id, order_date, min(order_date) OVER (PARTITION BY id) AS first_date
    FROM kept_sale WHERE id IS NOT NULL AND order_date IS NOT NULL
),
counts AS (
    SELECT
        strftime(first_date, '%Y-%m') AS cohort_month,
        date_diff('month', first_date, order_date)::INT AS months_since,
        count(DISTINCT id) AS buyers
    FROM visit GROUP BY ALL
)
SELECT *, buyers / cohort_size AS retention
FROM counts JOIN (SELECT cohort_month, buyers AS cohort_size FROM counts WHERE months_since = 0) USING (cohort_month)
