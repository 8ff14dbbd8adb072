-- How a release with new pages, refiled ids and month shifts differs from one of the records as they stand.
WITH all_days AS {{merged_daily_records}},
all_months AS {{merged_monthly_records}},
spellings AS (
    SELECT site_id, site_id IN (SELECT site_id FROM sites) AS registered,
           regexp_replace(lower(if(site_id LIKE '%"%"%', split_part(site_id, '"', 2), site_id)),
                          '[^\pL\p{Nd}]', '', 'g') AS plain
    FROM (SELECT site_id FROM all_days UNION SELECT site_id FROM all_months UNION SELECT site_id FROM sites)
),
moves AS (
    SELECT stray.site_id, min(known.site_id) AS target_id
    FROM spellings AS stray JOIN spellings AS known USING (plain)
    WHERE plain <> '' AND known.registered AND NOT stray.registered
    GROUP BY ALL HAVING count(*) = 1
),
refiled_days AS (
    SELECT * REPLACE (coalesce(target_id, site_id) AS site_id) FROM all_days LEFT JOIN moves USING (site_id)
),
refiled_months AS (
    SELECT * REPLACE (coalesce(target_id, site_id) AS site_id) FROM all_months LEFT JOIN moves USING (site_id)
),
shifted AS (
    WITH monthly_records AS (FROM refiled_months)
    SELECT 0 AS record_id, year, month, site_id, adt,
           list_position(['mon_fri', 'sat', 'sun_holiday'], day_type) - 1 AS day_code,
           make_date(listed_year, listed_month, 1) AS fetched_at
    FROM {{shift_site_months}}
),
earlier AS {{released_rows}},
later AS (WITH daily_records AS (FROM refiled_days), monthly_records AS (FROM shifted) FROM {{released_rows}})
SELECT table_name, year,
       count(earlier.row_values) AS n_before,
       count(*) FILTER (earlier.row_values IS NULL) AS n_inserted,
       count(*) FILTER (later.row_values IS NULL) AS n_deleted,
       count(*) FILTER (earlier.row_values <> later.row_values) AS n_updated,
       count(later.row_values) AS n_after
FROM earlier FULL JOIN later USING (table_name, year, row_key)
GROUP BY ALL
