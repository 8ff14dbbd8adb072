-- Each site's twelve months of greatest change.
WITH months AS (
    SELECT * FROM {{compare_previous_year}} WHERE day_type = 'workday' AND adt > 0 AND base_adt > 0
),
spans AS (
    SELECT site_id, opening.year, opening.month,
           count(*) AS n_months, avg(ln(later.adt / later.base_adt)) AS score
    FROM months AS opening JOIN months AS later USING (site_id)
    WHERE (later.year - opening.year) * 12 + later.month - opening.month BETWEEN 0 AND 11
    GROUP BY ALL
    HAVING n_months >= 10
),
best AS (SELECT * FROM spans QUALIFY max(abs(score)) OVER (PARTITION BY site_id) - abs(score) <= 1e-9)
SELECT site_id, year, month, n_months, exp(score) AS factor,
       (site_id, year) IN (SELECT (site_id, split_year) FROM site_splits) AS declared
FROM best
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY year, month) = 1
