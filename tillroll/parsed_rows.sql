WITH
customer_text AS (SELECT nullif(COLUMNS(*), '') FROM customer_rows),
refresh_text AS (SELECT nullif(COLUMNS(*), '') FROM customer_refresh),
update_text AS (
    SELECT nullif(COLUMNS(* EXCLUDE (delivery_id, line_no, received_at)), ''), delivery_id, line_no, received_at
    FROM customer_updates
),
order_text AS (
    SELECT nullif(COLUMNS(* EXCLUDE (delivery_id, received_at)), ''), delivery_id, received_at FROM order_rows
),
bucket(position, age_bucket, lowest, highest) AS (
    VALUES (1, '<18', 0, 17), (2, '18-29', 18, 29), (3, '30-44', 30, 44), (4, '45-59', 45, 59), (5, '60+', 60, 199)
),
buyer AS (
    SELECT parsed.*, age_bucket, coalesce(abs(north) <= 90 AND abs(east) <= 180, false) AS located
    FROM (
        SELECT *, trunc(NUMBER(age)) AS years, NUMBER(latitude) AS north, NUMBER(longitude) AS east FROM customer_text
    ) parsed
    LEFT JOIN bucket ON years BETWEEN lowest AND highest
),
sale AS (
    SELECT
        *,
        NUMBER(order_total) AS number,
        coalesce(NUMBER(order_total), 0) AS amount,
        order_status IS NOT DISTINCT FROM 'CANCELLED' AS cancelled,
        CASE WHEN regexp_full_match(order_datetime, '\d\d/\d\d/\d\d')
            THEN try_strptime(order_datetime[:6] || '20' || order_datetime[7:], '%d/%m/%Y')::DATE
        END AS order_date,
        make_timestamp(epoch_us(received_at))::DATE AS received_day
    FROM order_text
),
kept_sale AS (SELECT * FROM sale WHERE NOT cancelled),
pair AS (SELECT * FROM sale JOIN buyer USING (id)),
kept_pair AS (SELECT * FROM pair WHERE NOT cancelled),
gender_bar AS (
    SELECT
        'gender' AS dimension,
        (row_number() OVER (ORDER BY gender NULLS LAST))::INT AS position,
        coalesce(gender, 'nan') AS label,
        sum(amount)::DOUBLE AS order_total
    FROM kept_pair GROUP BY gender
),
age_bar AS (
    SELECT 'age_bucket' AS dimension, position, age_bucket AS label, coalesce(sum(amount), 0)::DOUBLE AS order_total
    FROM bucket LEFT JOIN kept_pair USING (age_bucket) GROUP BY position, age_bucket
)
