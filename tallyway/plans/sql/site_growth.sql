-- Each site's workday months beside the same month of 2002.
WITH workdays AS (
    SELECT *, make_date(year, month, 1) AS date FROM {{monthly_counts}} WHERE day_type = 'workday'
)
SELECT site_id, own.date, own.adt, base.date AS base_date, base.adt AS base_adt,
       100 * (own.adt / base.adt - 1) AS growth_pct
FROM workdays AS own JOIN workdays AS base USING (site_id, month)
WHERE base.year = 2002 AND own.year > base.year
ORDER BY site_id, own.date
