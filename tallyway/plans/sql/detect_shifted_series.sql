-- The shift that best aligns each site's listed year with its daily counts.
WITH counted AS (
    SELECT site_id, day_type, year * 12 + month AS period, avg(total) AS mean
    FROM {{typed_days}} WHERE total > 0 GROUP BY ALL
),
errors AS (
    SELECT site_id, year, (period - year * 12 - month)::INT AS shift,
           count(*) AS n_pairs, avg(abs(ln(adt / mean))) AS error
    FROM {{monthly_values}} JOIN counted USING (site_id, day_type)
    WHERE year >= 2011 AND adt > 0 AND abs(shift) <= 6
    GROUP BY ALL
    HAVING n_pairs >= 9
),
best AS (SELECT * FROM errors QUALIFY error - min(error) OVER (PARTITION BY site_id, year) <= 1e-9)
SELECT site_id, year, best.shift AS best_shift, best.n_pairs, best.error AS best_error,
       unshifted.error AS unshifted_error
FROM best LEFT JOIN (FROM errors WHERE shift = 0) AS unshifted USING (site_id, year)
QUALIFY row_number() OVER (PARTITION BY site_id, year ORDER BY abs(best.shift), best.shift) = 1
