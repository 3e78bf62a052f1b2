WITH either AS (
    SELECT id, gender, false AS is_new FROM customer_text UNION ALL SELECT id, gender, true FROM refresh_text
)
SELECT
    gender,
    count(*) FILTER (NOT is_new) AS old_pairs,
    count(*) FILTER (is_new) AS new_pairs,
    coalesce(sum(amount) FILTER (NOT is_new), 0)::DOUBLE AS old_total,
    coalesce(sum(amount) FILTER (is_new), 0)::DOUBLE AS new_total,
    sum(CASE WHEN is_new THEN amount ELSE -amount END)::DOUBLE AS total_change
FROM kept_sale JOIN either USING (id)
GROUP BY gender
