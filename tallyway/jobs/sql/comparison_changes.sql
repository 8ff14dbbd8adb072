-- The comparison rows that differ once it is rebuilt from scratch with the stored pages.
WITH versions AS {{merged_monthly_records}},
rebuilt AS (WITH monthly_records AS (FROM versions) SELECT * FROM {{monthly_comparison}})
SELECT basis, year, month, site_id, day_type,
       CASE WHEN prior.adt IS NULL THEN 'inserted'
            WHEN rebuilt.adt IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       prior.adt AS old_adt, prior.base_adt AS old_base_adt, rebuilt.adt, rebuilt.base_adt, rebuilt.change
FROM {{monthly_comparison}} AS prior FULL JOIN rebuilt USING (basis, year, month, site_id, day_type)
WHERE [prior.adt, prior.base_adt] IS DISTINCT FROM [rebuilt.adt, rebuilt.base_adt]
