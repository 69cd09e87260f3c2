-- uses: upsert_weather, upsert_flu, upsert_pm25
SELECT table_name, day, count(*) AS row_count, count(DISTINCT entity) AS n_entities
FROM (
    SELECT 'weather_raw' AS table_name, date AS day, point_id AS entity FROM upsert_weather
    UNION ALL SELECT 'flu_raw', week_start, region FROM upsert_flu
    UNION ALL SELECT 'pm25_raw', (datetime_utc AT TIME ZONE 'UTC')::DATE, location_id::VARCHAR FROM upsert_pm25
)
GROUP BY ALL
