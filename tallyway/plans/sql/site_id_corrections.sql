-- Unregistered site ids beside the registered sites that they match after case and punctuation.
WITH strays AS (
    SELECT site_id, count(*) AS n_records
    FROM (SELECT site_id FROM daily_records UNION ALL SELECT site_id FROM monthly_records)
    WHERE site_id NOT IN (SELECT site_id FROM sites)
    GROUP BY ALL
),
matches AS (
    SELECT strays.site_id, known.site_id AS suggested_id, spelling
    FROM strays
    JOIN (SELECT site_id, regexp_replace(lower(site_id), '[^\pL\pN]', '', 'g') AS spelling FROM sites) AS known
      ON spelling <> '' AND list_contains(
             [regexp_replace(lower(part), '[^\pL\pN]', '', 'g')
              FOR part IN list_append(regexp_split_to_array(strays.site_id, '[,;"]'), strays.site_id)],
             spelling)
)
SELECT site_id, n_records, first(suggested_id ORDER BY length(spelling) DESC, suggested_id) AS suggested_id,
       count(suggested_id) AS n_matches
FROM strays LEFT JOIN matches USING (site_id)
GROUP BY ALL
