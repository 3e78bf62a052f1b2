SELECT
    count(*) AS kept_pairs,
    count(gender) AS with_gender,
    count(age_bucket) AS with_age_bucket,
    count(*) FILTER (gender IS NULL AND age_bucket IS NULL) AS with_neither,
    CASE WHEN count(gender) > 0 THEN 'gender' WHEN count(*) > 0 THEN 'age_bucket' END AS dimension
FROM kept_pair
