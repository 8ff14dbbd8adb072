-- The daily records and those of the stored pages, with ids by which pages win ties.
SELECT * REPLACE ([0, record_id] AS record_id) FROM daily_records
UNION ALL BY NAME
SELECT *, [1, response_id] AS record_id FROM {{daily_page_records}}
