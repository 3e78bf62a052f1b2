WITH daily AS (SELECT gender, order_date, sum(amount) AS total FROM kept_pair GROUP BY ALL)
SELECT
    this.gender,
    this.order_date,
    this.total::DOUBLE AS day_total,
    (sum(earlier.total) FILTER (this.order_date - earlier.order_date < 7))::DOUBLE AS total_7d,
    sum(earlier.total)::DOUBLE AS total_28d
FROM daily this JOIN daily earlier
    ON this.gender IS NOT DISTINCT FROM earlier.gender AND this.order_date - earlier.order_date BETWEEN 0 AND 27
GROUP BY ALL
