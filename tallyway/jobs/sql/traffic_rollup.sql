-- Every daily count in its twelve groups.
WITH places AS (SELECT *, unnest(['site', 'network']) AS scope FROM {{typed_days}}),
periods AS (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period FROM places),
types AS (SELECT *, unnest([day_type, 'all']) AS type FROM periods)
SELECT scope, if(scope = 'site', site_id, '') AS site_id, period, type AS day_type,
       count(DISTINCT types.site_id) AS n_sites, count(*) AS n_site_days,
       sum(total)::BIGINT AS sum_total, max(total) AS max_total, avg(total) AS mean_total
FROM types
GROUP BY ALL
