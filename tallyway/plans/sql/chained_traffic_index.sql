-- Yearly growth chained outward from the base year, one year at a time.
WITH RECURSIVE links AS (
    SELECT day_type, year, 1 + change_pct / 100 AS link FROM {{annual_trend}}
    WHERE basis = 'prev_year' AND link > 0
),
chain(day_type, year, traffic_index) AS (
    SELECT DISTINCT day_type, 2011, 100::DOUBLE FROM links
    UNION ALL
    SELECT day_type, if(links.year > 2011, links.year, links.year - 1),
           if(links.year > 2011, traffic_index * link, traffic_index / link)
    FROM chain JOIN links USING (day_type)
    WHERE chain.year = if(links.year > 2011, links.year - 1, links.year)
)
SELECT day_type, year, link, traffic_index FROM chain LEFT JOIN links USING (day_type, year)
