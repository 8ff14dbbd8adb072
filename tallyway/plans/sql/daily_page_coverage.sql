-- The state of every daily page of a full load.
WITH grid AS (
    SELECT site_id, (2011 + page // 12)::INT AS year, (page % 12 + 1)::INT AS month
    FROM (SELECT site_id, unnest(range(36)) AS page FROM sites)
)
SELECT site_id, year, month, count(DISTINCT response_id) AS n_responses,
       CASE WHEN count(response_id) > count(reason) THEN 'fetched'
            WHEN (site_id, year, month) IN (SELECT (site_id, year, month) FROM daily_records) THEN 'archived'
            WHEN count(response_id) > 0 THEN 'rejected'
            ELSE 'missing' END AS status
FROM grid
LEFT JOIN raw_daily USING (site_id, year, month)
LEFT JOIN (SELECT response_id, reason FROM {{rejected_daily_pages}}) USING (response_id)
GROUP BY site_id, year, month
