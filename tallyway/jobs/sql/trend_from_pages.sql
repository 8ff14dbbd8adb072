-- The monthly trend with the records of the stored pages in place of the monthly records.
WITH monthly_records AS (SELECT *, response_id AS record_id FROM {{monthly_page_records}})
SELECT * FROM {{monthly_trend}}
