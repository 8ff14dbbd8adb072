-- Days far from the median of like days.
WITH days AS {{typed_days}},
usual AS (
    SELECT site_id, year, month, day_type, median(total::DOUBLE) AS median_total, mad(total::DOUBLE) AS mad
    FROM days GROUP BY ALL HAVING count(*) >= 5
)
SELECT site_id, date, day_type, total, median_total, mad, (total - median_total) / mad AS score
FROM days JOIN usual USING (site_id, year, month, day_type)
WHERE mad > 0 AND abs(score) > 6
