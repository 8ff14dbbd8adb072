-- Natural keys that several input rows hold.
WITH keyed(table_name, site_id, key_rest, whole_row) AS (
    SELECT 'daily_records', site_id, concat_ws('|', year, month, day), t::VARCHAR FROM daily_records AS t
    UNION ALL
    SELECT 'monthly_records', site_id, concat_ws('|', year, month, day_code), t::VARCHAR
    FROM monthly_records AS t
    UNION ALL
    SELECT 'raw_daily', site_id, concat_ws('|', year, month), t::VARCHAR FROM raw_daily AS t
    UNION ALL
    SELECT 'raw_monthly', site_id, request_code, t::VARCHAR FROM raw_monthly AS t
    UNION ALL
    SELECT 'site_splits', site_id, donor_id, t::VARCHAR FROM site_splits AS t
    UNION ALL
    SELECT 'site_shifts', site_id, from_year::VARCHAR, t::VARCHAR FROM site_shifts AS t
)
SELECT table_name, site_id, key_rest, count(*) AS n_rows, count(DISTINCT whole_row) AS n_distinct
FROM keyed
GROUP BY ALL
HAVING n_rows > 1
