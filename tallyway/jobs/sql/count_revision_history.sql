-- The successive states of each daily count.
WITH states AS (
    SELECT *
    FROM (SELECT DISTINCT site_id, date, record_id, fetched_at, dir1, dir2, total FROM {{dated_records}})
    WHERE date IS NOT NULL
    QUALIFY [dir1, dir2, total] IS DISTINCT FROM
            lag([dir1, dir2, total]) OVER (PARTITION BY site_id, date ORDER BY fetched_at, record_id)
)
SELECT site_id, date, (row_number() OVER versions)::INT AS version, dir1, dir2, total,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM states
WINDOW versions AS (PARTITION BY site_id, date ORDER BY fetched_at, record_id)
