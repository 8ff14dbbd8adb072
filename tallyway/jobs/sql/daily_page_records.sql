-- The records of the usable daily responses.
WITH days AS (
    SELECT *, '$.val."' || day || '"' AS snow_path, try_cast(snow_json AS JSON) AS snow_lookup
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM raw_daily)
    JOIN (FROM {{unwrap_pages}} WHERE kind = 'daily') USING (response_id)
    JOIN {{daily_matrix_rows}} USING (response_id)
    WHERE NOT all_zero AND response_id NOT IN (SELECT response_id FROM {{rejected_daily_pages}})
)
SELECT response_id, year, month, day, site_id,
       trunc(numbers[2])::BIGINT AS dir1, trunc(numbers[3])::BIGINT AS dir2, trunc(numbers[4])::BIGINT AS total,
       numbers[9] AS rain,
       if(json_exists(snow_lookup, snow_path), try_cast(snow_lookup ->> snow_path AS DOUBLE), 0) AS snow,
       numbers[5] AS temp_min, numbers[8] AS temp_max, numbers[6] AS temp_7, numbers[7] AS temp_19, fetched_at
FROM days
