WITH quartiles AS (
    SELECT
        item,
        list_sort(list(number))[ceil(count(*) / 4)::BIGINT] AS low,
        list_sort(list(number))[ceil(3 * count(*) / 4)::BIGINT] AS high
    FROM kept_sale WHERE number IS NOT NULL GROUP BY item
)
SELECT
    id, order_datetime, item, delivery_id,
    number::DOUBLE AS amount, low::DOUBLE AS lower_quartile, high::DOUBLE AS upper_quartile
FROM kept_sale JOIN quartiles USING (item)
WHERE number NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
