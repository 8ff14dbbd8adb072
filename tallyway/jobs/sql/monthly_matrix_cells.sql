-- The cells of every readable monthly matrix, except for the yearly row, with their row's month.
SELECT *, list_position(['Jänner', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August',
                         'September', 'Oktober', 'November', 'Dezember'], label)::INT AS month
FROM {{matrix_cells}}
WHERE kind = 'monthly' AND (row_no = 0 OR label IS DISTINCT FROM 'JAHR')
