-- The comparison rows that have day counts both in their year and in their base year.
WITH weights AS {{day_counts}}
SELECT c.*, own.n_days, base.n_days AS base_n_days, adt / nullif(base_adt, 0) AS ratio
FROM {{monthly_comparison}} AS c
JOIN weights AS own USING (year, month, day_type)
JOIN weights AS base
  ON base.year = if(basis = '2011', 2011, c.year - 1) AND base.month = c.month AND base.day_type = c.day_type
