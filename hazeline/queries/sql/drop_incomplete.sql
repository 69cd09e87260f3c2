-- uses: aq_measurement_rows
SELECT *
FROM aq_measurement_rows
WHERE kind = 'measurements' AND sensor_id IS NOT NULL AND value IS NOT NULL AND datetime_utc IS NOT NULL
