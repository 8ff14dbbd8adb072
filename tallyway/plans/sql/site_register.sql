-- Every site with the extent of its data.
WITH days AS {{daily_counts}}, months AS {{monthly_values}},
ids AS (SELECT site_id FROM sites UNION SELECT site_id FROM days UNION SELECT site_id FROM months)
SELECT ids.site_id, sites.site_id IS NOT NULL AS registered, name, dir1_label, dir2_label,
       (SELECT count(*) FROM days WHERE site_id = ids.site_id) AS n_days,
       (SELECT min(date) FROM days WHERE site_id = ids.site_id) AS first_date,
       (SELECT max(date) FROM days WHERE site_id = ids.site_id) AS last_date,
       (SELECT count(DISTINCT (year, month)) FROM months WHERE site_id = ids.site_id) AS n_months
FROM ids LEFT JOIN sites ON sites.site_id = ids.site_id
