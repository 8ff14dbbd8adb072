-- Each holiday rule applied to each year. Easter follows Knuth's statement of the Gregorian rule.
WITH easter AS (
    SELECT year::INT AS year,
           year % 19 + 1 AS golden,
           year // 100 + 1 AS century,
           3 * century // 4 - 12 AS dropped_leap_days,
           (11 * golden + 20 + (8 * century + 5) // 25 - 5 - dropped_leap_days) % 30 AS epact,
           44 - epact - (epact = 24 OR (epact = 25 AND golden > 11))::INT AS early_moon,
           if(early_moon < 21, early_moon + 30, early_moon) AS full_moon,
           full_moon + 7 - (5 * year // 4 - dropped_leap_days - 10 + full_moon) % 7 AS day_of_march
    FROM generate_series(2002, 2015) AS years(year)
)
SELECT year, rule_order,
       CASE WHEN easter_offset IS NULL THEN try(make_date(year, month, day))
            ELSE make_date(year, 3, 1) + (day_of_march - 1 + easter_offset)::INT END AS date,
       name
FROM easter JOIN holiday_rules ON easter_offset IS NOT NULL OR month IS NOT NULL
WHERE date IS NOT NULL
