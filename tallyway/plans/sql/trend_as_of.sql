-- The annual trend from the records known at three dates; each shadows the record table.
WITH all_records AS (FROM monthly_records)
(WITH monthly_records AS (FROM all_records WHERE fetched_at < TIMESTAMP '2013-01-01')
 SELECT DATE '2013-01-01' AS as_of, * FROM {{annual_pairs}})
UNION ALL
(WITH monthly_records AS (FROM all_records WHERE fetched_at < TIMESTAMP '2013-07-01')
 SELECT DATE '2013-07-01', * FROM {{annual_pairs}})
UNION ALL
(WITH monthly_records AS (FROM all_records WHERE fetched_at < TIMESTAMP '2014-01-01')
 SELECT DATE '2014-01-01', * FROM {{annual_pairs}})
