-- Each monthly count over its year's day-weighted level; scaled before dividing so that ties are exact.
WITH counts AS {{monthly_counts}},
levels AS (
    SELECT year, site_id, day_type, sum(adt * n_days) AS traffic, sum(n_days) AS days
    FROM counts JOIN {{day_counts}} USING (year, month, day_type)
    GROUP BY ALL
)
SELECT counts.*, round(adt * days * 100000 / nullif(traffic, 0)) / 100000 AS seasonal_index
FROM counts LEFT JOIN levels USING (year, site_id, day_type)
