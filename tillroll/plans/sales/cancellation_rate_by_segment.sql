SELECT
    gender,
    coalesce(age_bucket, 'unknown') AS age_bucket,
    count(*) AS all_pairs,
    count(*) FILTER (cancelled) AS cancelled_pairs,
    avg(cancelled::INT) AS cancellation_rate,
    coalesce(sum(amount) FILTER (cancelled), 0)::DOUBLE AS cancelled_total
FROM pair GROUP BY ALL
