-- Each site's average daily traffic per month and day type, from the daily counts.
SELECT site_id, year, month, day_type,
       count(*) AS n_days, sum(total)::BIGINT AS sum_total, round(sum(total) / count(*))::BIGINT AS adt
FROM {{typed_days}}
GROUP BY ALL
