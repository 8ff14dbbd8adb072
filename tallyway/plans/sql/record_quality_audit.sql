-- Every daily record in the first class that applies to it.
WITH classed AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY record_id) > 1 THEN 'repeated'
                WHEN date IS NULL THEN 'bad_date'
                WHEN rank() OVER (PARTITION BY site_id, date ORDER BY fetched_at DESC, record_id DESC) > 1
                     THEN 'superseded'
                WHEN total IS NULL OR total = 0 THEN 'unmeasured'
                ELSE 'kept' END AS class
    FROM {{dated_records}}
)
SELECT site_id, count(*) AS n_rows,
       count(*) FILTER (class = 'repeated') AS n_repeated,
       count(*) FILTER (class = 'bad_date') AS n_bad_date,
       count(*) FILTER (class = 'superseded') AS n_superseded,
       count(*) FILTER (class = 'unmeasured') AS n_unmeasured,
       count(*) FILTER (class = 'kept') AS n_kept,
       count(*) FILTER (class = 'kept' AND total < 0) AS n_negative,
       count(*) FILTER (class = 'kept' AND dir1 + dir2 IS NULL) AS n_null_direction,
       count(*) FILTER (class = 'kept' AND dir1 + dir2 <> total) AS n_sum_mismatch
FROM classed
GROUP BY ALL
