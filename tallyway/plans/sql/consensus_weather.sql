-- Each date's most frequent readings.
WITH days AS {{newest_days}},
votes AS (
    SELECT date, site_id, reading, value, count(*) OVER (PARTITION BY date, reading, value) AS support
    FROM days UNPIVOT (value FOR reading IN (rain, snow, temp_min, temp_max, temp_7, temp_19))
),
settled AS (
    SELECT *, first_value(value) OVER (PARTITION BY date, reading ORDER BY support DESC, value) AS agreed
    FROM votes
)
SELECT date, count(DISTINCT site_id) AS n_sites,
       max(agreed) FILTER (reading = 'rain') AS rain,
       max(agreed) FILTER (reading = 'snow') AS snow,
       max(agreed) FILTER (reading = 'temp_min') AS temp_min,
       max(agreed) FILTER (reading = 'temp_max') AS temp_max,
       max(agreed) FILTER (reading = 'temp_7') AS temp_7,
       max(agreed) FILTER (reading = 'temp_19') AS temp_19,
       count(DISTINCT site_id) FILTER (value <> agreed) AS n_dissenting,
       bool_or(site_id = 'zirbelkai') AS in_weather_table
FROM days LEFT JOIN settled USING (date, site_id)
GROUP BY date
