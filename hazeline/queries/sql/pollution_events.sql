-- uses: site_distances, site_day_levels
WITH RECURSIVE high AS (
    SELECT *, row_number() OVER (ORDER BY day, location_id) AS node
    FROM site_day_levels SEMI JOIN site_positions USING (location_id)
    WHERE round(level, 6) > 35
), links AS (
    SELECT a.node AS node_a, b.node AS node_b
    FROM high a
    JOIN site_distances ON site_a = a.location_id AND km <= 10
    JOIN high b ON b.location_id = site_b AND abs(a.day - b.day) <= 1
), reachable(node, other) AS (
    SELECT node, node FROM high
    UNION
    SELECT node, node_b FROM reachable JOIN links ON node_a = other
)
SELECT min(day) AS start_date, arg_min(location_id, node) AS first_location_id, max(day) AS end_date,
       count(DISTINCT location_id) AS n_sites, count(*) AS n_site_days, max(level) AS peak_level
FROM high JOIN (SELECT node, min(other) AS event FROM reachable GROUP BY ALL) USING (node)
GROUP BY event
