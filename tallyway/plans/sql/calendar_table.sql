-- Every date with its day type.
SELECT date, weekday,
       CASE WHEN weekday = 6 OR holiday IS NOT NULL THEN 'sun_holiday'
            WHEN weekday = 5 THEN 'sat'
            ELSE 'mon_fri' END AS day_type
FROM {{calendar_listing}}
