WITH either AS (
    SELECT * FROM (SELECT *, false AS is_new FROM customer_text UNION ALL SELECT *, true FROM refresh_text)
    WHERE id IS NOT NULL
),
odd_row AS (SELECT * EXCLUDE is_new, count(DISTINCT is_new) AS sides FROM either GROUP BY ALL HAVING sides = 1),
odd_value AS (
    SELECT id, name FROM either UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id, is_new))))
    GROUP BY id, name, value HAVING count(DISTINCT is_new) = 1
),
counts AS (
    SELECT id, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM either SEMI JOIN odd_row USING (id) GROUP BY id
)
SELECT
    id,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
    old_rows,
    new_rows,
    [
        name FOR name IN ['full_name', 'address', 'age', 'gender', 'latitude', 'longitude', 'email_adress']
        IF old_rows > 0 AND new_rows > 0 AND list_contains(names, name)
    ] AS changed_columns
FROM counts LEFT JOIN (SELECT id, list(name) AS names FROM odd_value GROUP BY id) USING (id)
