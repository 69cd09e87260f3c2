-- uses: sensor_quota, latest_with_fallback
SELECT sensor_id, location_id, location_name, latitude, longitude,
       value, coalesce(unit, unit_hint) AS unit, datetime_utc
FROM sensor_quota JOIN latest_with_fallback USING (sensor_id, location_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id, location_id ORDER BY box_id, slot) = 1
