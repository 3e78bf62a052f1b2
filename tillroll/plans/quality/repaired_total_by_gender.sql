WITH repaired_buyer AS (
    SELECT
        nullif(ltrim(regexp_replace(trim(id, ' '), '\.0$', ''), '0'), '') AS form,
        min(CASE plain WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' ELSE nullif(plain, '') END) AS gender
    FROM (SELECT id, lower(trim(gender, ' ')) AS plain FROM customer_text)
    GROUP BY form
),
repaired_sale AS (
    SELECT
        ltrim(regexp_replace(trim(id, ' '), '\.0$', ''), '0') AS form,
        regexp_replace(order_total, '[$€,]', '', 'g') AS bare_total
    FROM order_text
    WHERE coalesce(lower(trim(order_status, ' ')), '') NOT IN ('cancelled', 'canceled')
)
SELECT gender, count(*) AS kept_orders, coalesce(sum(NUMBER(bare_total)), 0)::DOUBLE AS order_total
FROM repaired_sale JOIN repaired_buyer USING (form)
GROUP BY gender
