-- The daily responses that cannot be used.
SELECT DISTINCT response_id, site_id, year, month, if(status = 'ok', 'bad_row', status) AS reason
FROM raw_daily
JOIN (FROM {{unwrap_pages}} WHERE kind = 'daily') USING (response_id)
LEFT JOIN {{daily_matrix_rows}} USING (response_id)
WHERE status <> 'ok' OR malformed
   OR (NOT all_zero AND (year NOT BETWEEN 1 AND 9999 OR try(make_date(year, month, day)) IS NULL))
