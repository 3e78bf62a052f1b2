SELECT
    age_bucket,
    (row_number() OVER (PARTITION BY age_bucket ORDER BY total DESC, id))::INT AS customer_rank,
    id,
    total::DOUBLE AS order_total,
    total::DOUBLE / nullif(sum(total) OVER (PARTITION BY age_bucket), 0)::DOUBLE AS bucket_share
FROM (SELECT age_bucket, id, sum(amount) AS total FROM kept_pair WHERE age_bucket IS NOT NULL GROUP BY ALL)
QUALIFY customer_rank <= 20
