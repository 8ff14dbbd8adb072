-- Every counter that can be reached from a site along split links, by all routes without a loop.
WITH RECURSIVE links AS (SELECT DISTINCT site_id, donor_id FROM site_splits WHERE site_id <> donor_id),
routes(route) AS (
    SELECT [site_id, donor_id] FROM links
    UNION ALL
    SELECT list_append(route, donor_id) FROM routes JOIN links ON site_id = route[-1]
    WHERE NOT list_contains(route, donor_id)
),
reached AS (
    SELECT route[1] AS site_id, route[-1] AS descendant_id, min(len(route) - 1)::INT AS depth
    FROM routes GROUP BY ALL
)
SELECT *, [descendant_id, site_id] IN (SELECT [site_id, descendant_id] FROM reached) AS in_cycle FROM reached
