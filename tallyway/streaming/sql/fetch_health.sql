-- Responses per kind and hour, by outcome.
WITH outcomes AS (
    SELECT 'daily' AS kind, response_id, fetched_at, reason
    FROM raw_daily LEFT JOIN {{rejected_daily_pages}} USING (response_id)
    UNION
    SELECT 'monthly', response_id, fetched_at, reason
    FROM raw_monthly LEFT JOIN {{rejected_monthly_pages}} USING (response_id)
)
SELECT kind, date_trunc('hour', fetched_at) AS window_start, count(*) AS n_responses,
       count(*) FILTER (reason IS NULL) AS n_accepted,
       count(*) FILTER (reason = 'bad_json') AS n_bad_json,
       count(*) FILTER (reason = 'no_matrix') AS n_no_matrix,
       count(*) FILTER (reason = 'bad_row') AS n_bad_row
FROM outcomes
GROUP BY ALL
