-- The state of every monthly page of a full load.
WITH grid AS (
    SELECT site_id, unnest(['wt', 'sa', 'sof']) AS request_code, unnest([0, 1, 2]) AS day_code FROM sites
)
SELECT site_id, request_code, count(DISTINCT response_id) AS n_responses,
       CASE WHEN count(response_id) > count(reason) THEN 'fetched'
            WHEN (site_id, day_code) IN (SELECT (site_id, day_code) FROM monthly_records) THEN 'archived'
            WHEN count(response_id) > 0 THEN 'rejected'
            ELSE 'missing' END AS status
FROM grid
LEFT JOIN raw_monthly USING (site_id, request_code)
LEFT JOIN (SELECT response_id, reason FROM {{rejected_monthly_pages}}) USING (response_id)
GROUP BY site_id, request_code, day_code
