WITH spelling AS (SELECT gender, count(*) AS uses FROM buyer GROUP BY gender),
variant AS (
    SELECT rare.gender
    FROM spelling rare JOIN spelling common
        ON lower(trim(rare.gender, ' ')) = lower(trim(common.gender, ' ')) AND rare.uses < common.uses
),
counts AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (id IS NULL) AS id_missing,
        count(*) FILTER (id IN (SELECT id FROM buyer GROUP BY id HAVING count(*) > 1)) AS id_repeated,
        count(*) FILTER (gender IS NULL) AS gender_missing,
        count(*) FILTER (gender IN (SELECT gender FROM variant)) AS gender_variant,
        count(*) FILTER (age_bucket IS NULL) AS age_invalid,
        count(*) FILTER (coalesce(latitude, longitude) IS NOT NULL AND NOT located) AS location_invalid,
        count(*) FILTER (NOT regexp_full_match(email_adress, ' *[^ @]+@[^ @]+ *')) AS email_invalid
    FROM buyer
)
SELECT rule_name, checked_rows, failed_rows
FROM counts UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE checked_rows)))
