SELECT
    gender,
    (row_number() OVER (PARTITION BY gender ORDER BY sum(amount) DESC, item))::INT AS item_rank,
    item,
    count(*) AS kept_pairs,
    sum(amount)::DOUBLE AS order_total
FROM kept_pair WHERE item IS NOT NULL GROUP BY gender, item
QUALIFY item_rank <= 10
