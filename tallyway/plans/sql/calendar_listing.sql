-- Every date with the name of its holiday.
SELECT date, arg_max(name, rule_order) AS holiday, (isodow(date) - 1)::INT AS weekday
FROM (SELECT range::DATE AS date FROM range(DATE '2002-01-01', DATE '2016-01-01', INTERVAL 1 DAY))
LEFT JOIN {{holiday_table}} USING (date)
GROUP BY date
