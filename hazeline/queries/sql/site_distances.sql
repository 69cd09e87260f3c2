-- uses: site_positions
-- The distance between any two sites within a degree of latitude, each site with itself included.
SELECT a.location_id AS site_a, b.location_id AS site_b,
       2 * 6371 * asin(least(1, sqrt(
           sin(radians(a.latitude - b.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
       ))) AS km
FROM site_positions a JOIN site_positions b ON a.latitude BETWEEN b.latitude - 1 AND b.latitude + 1
