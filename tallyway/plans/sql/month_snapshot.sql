-- The registered sites' change on the weekdays of October 2012.
SELECT name, c.*
FROM {{monthly_comparison}} AS c JOIN sites USING (site_id)
WHERE (year, month, day_type) = (2012, 10, 'mon_fri')
