SELECT
    strftime(order_date, '%Y-%m') AS order_month,
    gender,
    coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS closed_total,
    count(*) FILTER (late) AS late_pairs,
    sum(amount)::DOUBLE AS restated_total
FROM (SELECT *, received_day > date_trunc('month', order_date) + INTERVAL 1 MONTH AS late FROM kept_pair)
WHERE order_date IS NOT NULL
GROUP BY ALL
