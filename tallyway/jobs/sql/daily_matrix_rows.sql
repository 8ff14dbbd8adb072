-- The rows after the header of every readable daily matrix.
SELECT response_id, row_no::INT AS day, list(number ORDER BY cell_no) AS numbers,
       bool_or(width <> 9 OR (cell_no > 0 AND text IS NOT NULL AND number IS NULL)) AS malformed,
       count(*) FILTER (cell_no IN (1, 2, 3) AND number = 0) = 3 AS all_zero
FROM {{matrix_cells}}
WHERE kind = 'daily' AND row_no > 0
GROUP BY ALL
