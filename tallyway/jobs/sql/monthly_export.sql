-- What the monthly CSV export holds.
SELECT year, month, site_id, day_code, adt FROM monthly_records
