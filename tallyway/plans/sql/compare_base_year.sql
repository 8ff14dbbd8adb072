-- Each monthly count beside that of the base year.
WITH counts AS {{monthly_counts}}
SELECT '2011' AS basis, own.year, month, site_id, day_type, own.adt, base.adt AS base_adt,
       own.adt / nullif(base.adt, 0) - 1 AS change
FROM counts AS own JOIN counts AS base USING (site_id, day_type, month)
WHERE base.year = 2011
