SELECT
    (CASE WHEN located THEN floor(north) END)::INT AS cell_latitude,
    (CASE WHEN located THEN floor(east) END)::INT AS cell_longitude,
    count(DISTINCT id) AS buyers,
    count(*) AS kept_pairs,
    sum(amount)::DOUBLE AS order_total
FROM kept_pair GROUP BY ALL
