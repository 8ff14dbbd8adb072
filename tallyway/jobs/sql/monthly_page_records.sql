-- The records of the usable monthly responses.
WITH cells AS {{monthly_matrix_cells}}
SELECT response_id, header.number::INT AS year, cell.month, site_id,
       (list_position(['wt', 'sa', 'sof'], request_code) - 1)::INT AS day_code, cell.number AS adt, fetched_at
FROM (SELECT DISTINCT * EXCLUDE (body) FROM raw_monthly)
JOIN cells AS cell USING (response_id)
JOIN cells AS header USING (response_id, cell_no)
WHERE header.row_no = 0 AND cell.row_no > 0 AND cell_no > 0
  AND response_id NOT IN (SELECT response_id FROM {{rejected_monthly_pages}})
