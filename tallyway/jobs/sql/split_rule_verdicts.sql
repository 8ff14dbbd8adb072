-- Each split rule with the growth of its old site, alone and merged, beside that of unsplit sites.
WITH workdays AS (SELECT site_id, year, month, adt FROM {{monthly_counts}} WHERE day_type = 'workday' AND adt > 0),
rules AS (SELECT DISTINCT site_id, donor_id, split_year FROM site_splits),
donated AS (
    SELECT rules.site_id, year, month, sum(adt) AS donated_adt
    FROM rules JOIN workdays ON workdays.site_id = donor_id AND year = split_year
    WHERE rules.site_id <> donor_id
    GROUP BY ALL
),
ratios AS (
    SELECT site_id, year AS split_year,
           sum(adt) / sum(base_adt) AS own_ratio, sum(adt + coalesce(donated_adt, 0)) / sum(base_adt) AS merged_ratio
    FROM workdays
    JOIN (SELECT site_id, year + 1 AS year, month, adt AS base_adt FROM workdays) USING (site_id, year, month)
    LEFT JOIN donated USING (site_id, year, month)
    GROUP BY ALL
),
controls AS (
    SELECT split_year, median(own_ratio) AS control_ratio
    FROM ratios
    WHERE site_id NOT IN (SELECT site_id FROM rules UNION SELECT donor_id FROM rules)
    GROUP BY ALL
),
starts AS (SELECT site_id AS donor_id, min(year) AS donor_first_year FROM workdays GROUP BY ALL)
SELECT site_id, donor_id, split_year, own_ratio, merged_ratio, control_ratio, donor_first_year,
       CASE WHEN site_id = donor_id THEN 'self'
            WHEN donor_first_year <> split_year THEN 'wrong_start'
            WHEN own_ratio + merged_ratio + control_ratio + donor_first_year IS NULL THEN 'untested'
            WHEN abs(own_ratio - control_ratio) - abs(merged_ratio - control_ratio) > 1e-9 THEN 'confirmed'
            ELSE 'doubtful' END AS verdict
FROM rules
LEFT JOIN ratios USING (site_id, split_year)
LEFT JOIN controls USING (split_year)
LEFT JOIN starts USING (donor_id)
