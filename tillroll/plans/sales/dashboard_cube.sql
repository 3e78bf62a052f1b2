SELECT
    grouping(gender, age_bucket, order_month)::INT AS rolled_up,
    gender,
    age_bucket,
    order_month,
    count(*) AS kept_pairs,
    count(DISTINCT id) AS buyers,
    sum(amount)::DOUBLE AS order_total
FROM (
    SELECT
        id, amount, gender, coalesce(age_bucket, 'unknown') AS age_bucket,
        coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month
    FROM kept_pair
)
GROUP BY CUBE (gender, age_bucket, order_month)
HAVING count(*) > 0
