-- The archive's starting and added rows per site and year, and the clean counts that they give together.
WITH all_days AS (
    SELECT *, false AS added FROM daily_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (response_id), response_id AS record_id, true AS added FROM {{daily_page_records}}
),
all_months AS (
    SELECT *, false AS added FROM monthly_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (response_id), response_id AS record_id, true AS added FROM {{monthly_page_records}}
),
archived AS (
    SELECT kind, site_id, year, count(*) FILTER (NOT added) AS n_old, count(*) FILTER (added) AS n_added
    FROM (SELECT 'daily' AS kind, site_id, year, added FROM all_days
          UNION ALL SELECT 'monthly', site_id, year, added FROM all_months)
    GROUP BY ALL
),
clean AS (
    (WITH daily_records AS (SELECT * REPLACE ((added, record_id) AS record_id) FROM all_days)
     SELECT 'daily' AS kind, site_id, year(date) AS year, total FROM {{daily_counts}})
    UNION ALL
    (WITH monthly_records AS (SELECT * REPLACE ((added, record_id) AS record_id) FROM all_months)
     SELECT 'monthly', site_id, year, adt FROM {{monthly_counts}})
)
SELECT archived.*, count(total) AS n_clean, coalesce(sum(total), 0)::BIGINT AS control_sum
FROM archived LEFT JOIN clean USING (kind, site_id, year)
GROUP BY ALL
