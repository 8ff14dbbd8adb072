-- The matrix and snow lookup of each response.
WITH responses AS (
    SELECT 'daily' AS kind, response_id, body FROM raw_daily
    UNION
    SELECT 'monthly', response_id, body FROM raw_monthly
),
calls AS (SELECT kind, response_id, try_cast(body AS JSON) ->> '$.jscall[0]' AS call FROM responses),
wrapped AS (
    SELECT kind, response_id, try_cast(regexp_extract(call, '(?s)\(\((.*).{6}$', 1) AS JSON) AS wrapper
    FROM calls
),
scripts AS (
    SELECT kind, response_id,
           CASE WHEN json_type(wrapper, '$.val') = 'VARCHAR'
                THEN string_split(regexp_replace(wrapper ->> '$.val', '[\r\t]', '', 'g'), chr(10)) END AS lines
    FROM wrapped
),
cut AS (
    SELECT kind, response_id, lines,
           regexp_extract([l FOR l IN lines IF l ^@ 'chart_data'][-1], '(\[\[.*).$', 1) AS matrix,
           [l FOR l IN lines IF l ^@ 'days_with_snow_val'][-1] AS snow_line
    FROM scripts
),
typed AS (SELECT *, json_type(try_cast(matrix AS JSON), '$[*]') AS row_types FROM cut)
SELECT kind, response_id,
       CASE WHEN lines IS NULL THEN 'bad_json'
            WHEN list_distinct(row_types) = ['ARRAY'] THEN 'ok'
            ELSE 'no_matrix' END AS status,
       if(status = 'ok', matrix, NULL) AS matrix_json,
       if(status = 'ok', len(row_types), NULL)::INT AS n_rows,
       if(status = 'ok' AND '(' IN snow_line, regexp_extract(snow_line, '\((.*).{6}$', 1), NULL) AS snow_json
FROM typed
