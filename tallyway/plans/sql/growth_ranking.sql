-- All sites ranked by yearly growth.
SELECT basis, year, day_type, site_id, name, 100 * (adt_weighted / base_weighted - 1) AS growth_pct,
       rank() OVER (rivals ORDER BY round(growth_pct, 6) + 0.0 DESC) AS rank,
       count(*) OVER rivals AS n_sites
FROM {{annual_comparison}} LEFT JOIN sites USING (site_id)
WHERE base_weighted > 0
WINDOW rivals AS (PARTITION BY basis, year, day_type)
