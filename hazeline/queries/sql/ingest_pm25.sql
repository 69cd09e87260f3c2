-- uses: sweep_preview
SELECT * FROM pm25_raw ANTI JOIN sweep_preview USING (sensor_id, location_id, datetime_utc)
UNION ALL
SELECT sweep_preview.* FROM sweep_preview LEFT JOIN pm25_raw USING (sensor_id, location_id, datetime_utc)
