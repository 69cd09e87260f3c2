SELECT table_name, day, count(*) AS row_count, count(DISTINCT entity) AS n_entities
FROM (
    SELECT 'weather_raw' AS table_name, date AS day, point_id AS entity FROM weather_raw
    UNION ALL SELECT 'flu_raw', week_start, region FROM flu_raw
    UNION ALL SELECT 'pm25_raw', (datetime_utc AT TIME ZONE 'UTC')::DATE, location_id::VARCHAR FROM pm25_raw
)
GROUP BY ALL
