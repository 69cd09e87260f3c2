-- uses: site_distances
WITH RECURSIVE reachable(location_id, other) AS (
    SELECT location_id, location_id FROM site_positions
    UNION
    SELECT location_id, site_b FROM reachable JOIN site_distances ON site_a = other AND km <= 1
)
SELECT location_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
