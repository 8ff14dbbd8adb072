-- The monthly values with one continuous workday series.
WITH published AS {{monthly_values}}
SELECT year, month, site_id, if(year <= 2010 AND day_type = 'mon_fri', 'workday', day_type) AS day_type, adt
FROM published
WHERE year > 2010 OR day_type <> 'sat'
UNION ALL
SELECT year, month, site_id, 'workday', round(sum(adt * n_days) / sum(n_days))::BIGINT
FROM published JOIN {{day_counts}} USING (year, month, day_type)
WHERE year > 2010 AND day_type IN ('mon_fri', 'sat')
GROUP BY year, month, site_id
