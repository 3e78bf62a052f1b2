WITH split AS (
    SELECT
        amount,
        unnest(regexp_extract(
            item, '^([^ ()\r\n]+) ([^()\r\n]+) \(([^()\r\n]+)\)$', ['product_line', 'garment', 'colour']
        ))
    FROM kept_sale
)
SELECT
    (3 - grouping(product_line) - grouping(garment) - grouping(colour))::INT AS depth,
    product_line,
    garment,
    colour,
    count(*) AS kept_orders,
    sum(amount)::DOUBLE AS order_total
FROM (SELECT amount, coalesce(nullif(COLUMNS(* EXCLUDE amount), ''), 'unknown') FROM split)
GROUP BY ROLLUP (product_line, garment, colour)
HAVING count(*) > 0
