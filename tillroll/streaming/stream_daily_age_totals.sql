SELECT
    order_date,
    coalesce(age_bucket, 'unknown') AS age_bucket,
    count(*) FILTER (received_day - order_date <= 7) AS timely_pairs,
    count(*) FILTER (received_day - order_date > 7) AS late_pairs,
    coalesce(sum(amount) FILTER (received_day - order_date <= 7), 0)::DOUBLE AS order_total
FROM kept_pair WHERE order_date IS NOT NULL GROUP BY ALL
