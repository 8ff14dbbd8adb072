-- The daily counts before and after the stored pages join the records and win their ties.
WITH versions AS (
    SELECT * REPLACE ([0, record_id] AS record_id) FROM daily_records
    UNION ALL BY NAME
    SELECT *, [1, response_id] AS record_id FROM {{daily_page_records}}
),
merged AS (WITH daily_records AS (FROM versions) SELECT * FROM {{daily_counts}})
SELECT site_id, date,
       CASE WHEN prior.total IS NULL THEN 'inserted'
            WHEN merged.total IS NULL THEN 'deleted'
            WHEN [prior.dir1, prior.dir2, prior.total] IS DISTINCT FROM [merged.dir1, merged.dir2, merged.total]
                 THEN 'updated'
            ELSE 'unchanged' END AS action,
       merged.dir1, merged.dir2, merged.total
FROM {{daily_counts}} AS prior FULL JOIN merged USING (site_id, date)
