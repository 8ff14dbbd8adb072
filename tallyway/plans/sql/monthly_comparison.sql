-- Both comparisons, with donors added where the base predates the split.
WITH pairs AS (SELECT * FROM {{compare_previous_year}} UNION ALL SELECT * FROM {{compare_base_year}}),
donations AS (
    SELECT links.site_id, split_year, year, month, day_type, adt
    FROM (SELECT site_id, donor_id, min(split_year) AS split_year
          FROM site_splits WHERE site_id <> donor_id GROUP BY ALL) AS links
    JOIN {{monthly_counts}} AS counts ON counts.site_id = links.donor_id
),
merged AS (
    SELECT basis, p.year, p.month, p.site_id, p.day_type,
           (p.adt + coalesce(sum(d.adt), 0))::BIGINT AS adt, base_adt
    FROM pairs AS p
    LEFT JOIN donations AS d
           ON d.site_id = p.site_id AND d.year = p.year AND d.month = p.month AND d.day_type = p.day_type
          AND if(basis = '2011', 2011, p.year - 1) < split_year AND split_year <= p.year
    GROUP BY basis, p.year, p.month, p.site_id, p.day_type, p.adt, base_adt
)
SELECT *, adt / nullif(base_adt, 0) - 1 AS change FROM merged
