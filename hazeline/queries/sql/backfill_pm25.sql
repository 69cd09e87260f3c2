-- uses: resolve_unit
SELECT * FROM pm25_raw ANTI JOIN resolve_unit USING (sensor_id, location_id, datetime_utc)
UNION ALL
SELECT resolve_unit.* FROM resolve_unit LEFT JOIN pm25_raw USING (sensor_id, location_id, datetime_utc)
