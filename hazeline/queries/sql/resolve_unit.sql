-- uses: drop_incomplete, sensor_location
SELECT sensor_id, s.location_id, location_name, latitude, longitude,
       value, coalesce(unit, unit_hint) AS unit, datetime_utc
FROM drop_incomplete JOIN sensor_location s USING (sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id, datetime_utc ORDER BY fetched_at DESC, payload_id DESC, pos) = 1
