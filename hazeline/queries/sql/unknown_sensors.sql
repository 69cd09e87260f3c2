-- uses: aq_measurement_rows, aq_sensor_rows, sensor_location
SELECT sensor_id,
       CASE WHEN sensor_id IN (SELECT sensor_id FROM aq_sensor_rows WHERE location_id IS NOT NULL)
            THEN 'not_pm25' ELSE 'unlisted' END AS reason,
       count(*) AS n_readings, min(datetime_utc) AS first_reading, max(datetime_utc) AS last_reading
FROM aq_measurement_rows ANTI JOIN sensor_location USING (sensor_id)
WHERE kind = 'measurements' AND value IS NOT NULL AND datetime_utc IS NOT NULL
GROUP BY sensor_id
