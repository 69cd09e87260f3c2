-- uses: aq_location_rows
SELECT location_id, location_name, latitude, longitude
FROM aq_location_rows
WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, payload_id DESC, pos) = 1
