WITH entry AS (
    SELECT *, NULL AS valid_from FROM customer_text
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY full_name NULLS FIRST, address NULLS FIRST, age NULLS FIRST, gender NULLS FIRST,
            latitude NULLS FIRST, longitude NULLS FIRST, email_adress NULLS FIRST
    ) = 1
    UNION ALL
    SELECT * EXCLUDE (delivery_id, line_no) FROM update_text
    QUALIFY row_number() OVER (PARTITION BY id, received_at ORDER BY delivery_id DESC, line_no DESC) = 1
),
changed AS (
    SELECT *, [full_name, address, age, gender, latitude, longitude, email_adress] AS record
    FROM entry WHERE id IS NOT NULL
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT
    * EXCLUDE (valid_from, record),
    (row_number() OVER in_order)::INT AS version_no,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM changed
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
