-- uses: pm25_sensor_filter, current_sites
SELECT sensor_id, location_id, location_name, latitude, longitude, unit_hint
FROM pm25_sensor_filter LEFT JOIN current_sites USING (location_id)
WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY fetched_at DESC, payload_id DESC, pos) = 1
