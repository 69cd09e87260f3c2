-- The rows of the three raw tables by entity and day.
SELECT 'weather' AS feed, point_id AS entity, date AS day FROM weather_raw
UNION ALL SELECT 'flu', region, week_start FROM flu_raw
UNION ALL SELECT 'pm25', sensor_id::VARCHAR, (datetime_utc AT TIME ZONE 'UTC')::DATE FROM pm25_raw
