SELECT
    id, full_name, address, nullif(TRY_CAST(years AS BIGINT), -1) AS age_years, age_bucket, gender,
    north::DOUBLE AS latitude, east::DOUBLE AS longitude, email_adress
FROM buyer
