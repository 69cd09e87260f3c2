-- uses: aq_sensor_rows
SELECT * EXCLUDE (is_pm25) FROM aq_sensor_rows WHERE is_pm25
