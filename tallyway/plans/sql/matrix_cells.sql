-- Every cell of every readable matrix. Rows and cells count from 0; an empty row has one null cell.
WITH matrix_rows AS (
    SELECT kind, response_id, generate_subscripts(matrix, 1) - 1 AS row_no, unnest(matrix) ->> '$[*]' AS cells
    FROM (SELECT *, matrix_json -> '$[*]' AS matrix FROM {{unwrap_pages}} WHERE status = 'ok')
),
numbered AS (SELECT *, unnest(range(greatest(len(cells), 1))) AS cell_no FROM matrix_rows)
SELECT kind, response_id, row_no, cell_no, len(cells) AS width, cells[1] AS label, cells[cell_no + 1] AS text,
       CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN text::DOUBLE END AS number
FROM numbered
