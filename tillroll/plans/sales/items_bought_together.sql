WITH purchase AS (SELECT DISTINCT id, item FROM kept_sale WHERE id IS NOT NULL AND item IS NOT NULL),
owned AS (SELECT *, count(*) OVER (PARTITION BY item) AS buyers FROM purchase)
SELECT
    one.item,
    (row_number() OVER (PARTITION BY one.item ORDER BY count(*) DESC, other.item))::INT AS pair_rank,
    other.item AS other_item,
    count(*) AS shared_buyers,
    count(*) * (SELECT count(DISTINCT id) FROM purchase) / (one.buyers * other.buyers) AS lift
FROM owned one JOIN owned other ON one.id = other.id AND one.item <> other.item
GROUP BY one.item, one.buyers, other.item, other.buyers
HAVING count(*) >= 2
QUALIFY pair_rank <= 5
