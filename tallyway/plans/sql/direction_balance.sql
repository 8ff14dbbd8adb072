-- Each site's yearly traffic by direction.
WITH years AS (
    SELECT site_id, year(date)::INT AS year, count(*) AS n_days,
           sum(dir1)::BIGINT AS dir1_sum, sum(dir2)::BIGINT AS dir2_sum,
           sum(dir1) / sum(dir1 + dir2) AS dir1_share, count(*) FILTER (0 IN (dir1, dir2)) AS n_one_sided
    FROM {{daily_counts}}
    WHERE dir1 >= 0 AND dir2 >= 0 AND dir1 + dir2 > 0
    GROUP BY ALL
)
SELECT years.*, if(dir1_sum >= dir2_sum, dir1_label, dir2_label) AS busier_label
FROM years LEFT JOIN sites USING (site_id)
