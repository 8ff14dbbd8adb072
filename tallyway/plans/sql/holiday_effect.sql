-- Traffic on holidays against the same weekday of the two weeks before and after.
WITH days AS (
    SELECT * FROM {{daily_counts}} LEFT JOIN {{calendar_listing}} USING (date) WHERE total > 0
),
site_effects AS (
    SELECT site_id, feast.date, feast.holiday, feast.weekday, feast.total / avg(usual.total) - 1 AS effect
    FROM days AS feast JOIN days AS usual USING (site_id)
    WHERE feast.holiday IS NOT NULL AND usual.holiday IS NULL AND abs(usual.date - feast.date) IN (7, 14)
    GROUP BY site_id, feast.date, feast.holiday, feast.weekday, feast.total
)
SELECT date, holiday, weekday, count(*) AS n_sites, 100 * avg(effect) AS effect_pct
FROM site_effects
GROUP BY ALL
