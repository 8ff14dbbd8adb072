-- How many records are copies, refetches that changed nothing, or worth keeping.
WITH deliveries AS (
    SELECT 'daily' AS kind, site_id, year, month, day AS slot, fetched_at, record_id,
           [dir1, dir2, total] AS counts, [rain, snow, temp_min, temp_max, temp_7, temp_19] AS readings
    FROM daily_records
    UNION ALL
    SELECT 'monthly', site_id, year, month, day_code, fetched_at, record_id, [], [adt] FROM monthly_records
),
versions AS (
    SELECT *, counts IS DISTINCT FROM lag(counts) OVER history
              OR readings IS DISTINCT FROM lag(readings) OVER history
              OR lead(record_id) OVER history IS NULL AS kept
    FROM (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL)
    WINDOW history AS (PARTITION BY kind, site_id, year, month, slot ORDER BY fetched_at, record_id)
)
SELECT kind, site_id, year, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeated,
       count(*) FILTER (NOT kept) AS n_redundant, count(*) FILTER (kept) AS n_kept
FROM versions
GROUP BY ALL
