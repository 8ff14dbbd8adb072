-- The newest published value of each site, month and day type, unless it was withdrawn.
WITH winners AS (
    SELECT year, month, site_id, ['mon_fri', 'sat', 'sun_holiday'][day_code + 1] AS day_type,
           if(adt BETWEEN -2147483648 AND 2147483647, trunc(adt), NULL)::BIGINT AS adt
    FROM monthly_records
    WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day_code BETWEEN 0 AND 2
    QUALIFY row_number() OVER (
        PARTITION BY site_id, year, month, day_code ORDER BY fetched_at DESC, record_id DESC) = 1
)
SELECT * FROM winners WHERE adt <> 0
