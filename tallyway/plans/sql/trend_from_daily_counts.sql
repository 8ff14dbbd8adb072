-- The monthly trend with the means of the daily counts in place of the monthly records.
WITH counted AS (
    WITH monthly_records AS (
        SELECT 0 AS record_id, 0 AS fetched_at, year, month, site_id, adt,
               list_position(['mon_fri', 'sat', 'sun_holiday'], day_type) - 1 AS day_code
        FROM {{monthly_adt}}
    )
    SELECT basis, year, month, day_type, count(*) AS n_sites,
           100 * avg(change) AS change_pct, 200 * sqrt(var_pop(change) / count(change)) AS change_2se_pct
    FROM {{monthly_comparison}}
    GROUP BY ALL
)
SELECT counted.*, published.change_pct AS published_change_pct
FROM counted LEFT JOIN {{monthly_trend}} AS published USING (basis, year, month, day_type)
