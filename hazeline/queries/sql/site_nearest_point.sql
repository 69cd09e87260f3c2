-- uses: site_positions, listed_points
SELECT * FROM site_positions LEFT JOIN (
    SELECT location_id, point_id, lower(region_label) AS region,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(lat - latitude) / 2) ^ 2
               + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ^ 2
           ))) AS distance_km
    FROM site_positions JOIN listed_points ON lat BETWEEN latitude - 1 AND latitude + 1
    WHERE distance_km <= 25
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance_km, point_id) = 1
) USING (location_id)
