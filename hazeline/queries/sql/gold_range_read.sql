-- uses: upsert_pm25, weather_daily, flu_weather
WITH air AS (
    SELECT (datetime_utc AT TIME ZONE 'UTC')::DATE AS day, location_id, avg(value) AS pm25_avg
    FROM upsert_pm25
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT 'pm25_weather' AS model, day, location_id, NULL::VARCHAR AS region, NULL::BIGINT AS epiweek,
           pm25_avg, NULL::DOUBLE AS wili, temp_mean, temp_max, temp_min
    FROM air LEFT JOIN weather_daily ON date = day
    UNION ALL
    SELECT 'flu_weather', week_start, NULL, region, epiweek, NULL, wili, temp_mean_epiwk, temp_max_epiwk, temp_min_epiwk
    FROM flu_weather
)
WHERE day BETWEEN '2026-12-02' AND '2026-12-29'
