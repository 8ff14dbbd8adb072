-- The monthly values before and after the stored pages are merged in.
WITH versions AS {{merged_monthly_records}},
merged AS (WITH monthly_records AS (FROM versions) SELECT * FROM {{monthly_values}})
SELECT site_id, year, month, day_type,
       CASE WHEN prior.adt IS NULL THEN 'inserted'
            WHEN merged.adt IS NULL THEN 'deleted'
            WHEN prior.adt <> merged.adt THEN 'updated'
            ELSE 'unchanged' END AS action,
       prior.adt AS old_adt, merged.adt
FROM {{monthly_values}} AS prior FULL JOIN merged USING (site_id, year, month, day_type)
