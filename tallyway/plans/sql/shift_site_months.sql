-- Monthly values under their true months.
WITH ruled AS (
    SELECT v.site_id, day_type, year AS listed_year, month AS listed_month, adt,
           coalesce(months, 0) AS shift_months,
           make_date(year, month, 1) + to_months(shift_months) AS moved
    FROM {{monthly_values}} AS v
    LEFT JOIN site_shifts AS s
           ON s.site_id = v.site_id AND year BETWEEN from_year AND coalesce(to_year, year)
    QUALIFY row_number() OVER (
        PARTITION BY v.site_id, day_type, year, month ORDER BY from_year DESC, months DESC) = 1
)
SELECT site_id, day_type, listed_year, listed_month, shift_months,
       year(moved)::INT AS year, month(moved)::INT AS month, adt,
       count(*) OVER (PARTITION BY site_id, day_type, moved) > 1 AS collides
FROM ruled
