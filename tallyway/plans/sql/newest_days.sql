-- The newest record of each site and date, with its weather to two decimals.
SELECT date, site_id, dir1, dir2, total,
       try_cast(COLUMNS('^(rain|snow|temp_.*)$')::VARCHAR AS DECIMAL(5, 2))
FROM {{dated_records}}
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY fetched_at DESC, record_id DESC) = 1
