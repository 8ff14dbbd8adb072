-- The monthly responses that cannot be used.
WITH cells AS {{monthly_matrix_cells}},
years AS (SELECT response_id, cell_no, number AS year FROM cells WHERE row_no = 0 AND cell_no > 0),
bad AS (
    SELECT response_id FROM years GROUP BY ALL
    HAVING count(*) > count(DISTINCT year) FILTER (year BETWEEN 1000 AND 9999 AND year = trunc(year))
    UNION
    SELECT response_id FROM cells WHERE row_no > 0 AND cell_no = 0 GROUP BY ALL
    HAVING count(*) > count(DISTINCT month)
    UNION
    SELECT response_id FROM cells JOIN years USING (response_id, cell_no)
    WHERE text IS NOT NULL AND number IS NULL
)
SELECT DISTINCT response_id, site_id, request_code, if(status = 'ok', 'bad_row', status) AS reason
FROM raw_monthly JOIN (FROM {{unwrap_pages}} WHERE kind = 'monthly') USING (response_id)
WHERE status <> 'ok' OR request_code NOT IN ('wt', 'sa', 'sof') OR response_id IN (FROM bad)
