WITH month AS (
    SELECT
        strftime(least(order_date, received_day), '%Y-%m') AS order_month,
        count(*) FILTER (order_date <= received_day) AS kept_orders,
        count(*) FILTER (order_date > received_day) AS postdated_orders,
        list_sort(list((received_day - order_date)::INT) FILTER (order_date <= received_day)) AS lags
    FROM kept_sale WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT
    order_month,
    kept_orders,
    lags[(50 * kept_orders + 99) // 100] AS days_to_50_percent,
    lags[(90 * kept_orders + 99) // 100] AS days_to_90_percent,
    lags[(99 * kept_orders + 99) // 100] AS days_to_99_percent,
    lags[kept_orders] AS days_to_100_percent,
    postdated_orders
FROM month
