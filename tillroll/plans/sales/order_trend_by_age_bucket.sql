WITH counted AS (
    SELECT date_trunc('month', order_date) AS month_start, age_bucket, amount FROM kept_pair
    WHERE order_date IS NOT NULL AND age_bucket IS NOT NULL
),
slot AS (SELECT DISTINCT month_start, unnest((SELECT list(age_bucket) FROM bucket)) AS age_bucket FROM counted),
monthly AS (
    SELECT month_start, age_bucket, count(amount) AS kept_pairs, coalesce(sum(amount), 0)::DOUBLE AS order_total
    FROM slot LEFT JOIN counted USING (month_start, age_bucket) GROUP BY ALL
)
SELECT
    strftime(this.month_start, '%Y-%m') AS order_month,
    this.age_bucket,
    this.kept_pairs,
    this.order_total,
    this.order_total / nullif(earlier.order_total, 0) AS growth_ratio
FROM monthly this LEFT JOIN monthly earlier
    ON this.age_bucket = earlier.age_bucket AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
