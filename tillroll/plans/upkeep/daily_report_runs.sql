WITH run AS (SELECT DISTINCT received_day AS run_date FROM sale),
received AS (SELECT received_day, gender, sum(amount) AS total FROM kept_pair GROUP BY ALL)
SELECT
    run_date,
    gender,
    coalesce(sum(total) FILTER (received_day = run_date), 0)::DOUBLE AS added_total,
    sum(total)::DOUBLE AS order_total
FROM run JOIN received ON received_day <= run_date
GROUP BY run_date, gender
