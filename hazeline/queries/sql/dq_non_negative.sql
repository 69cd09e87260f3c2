-- uses: pm25_measurements, pm25_weather, flu_weather
SELECT * FROM (
    SELECT 'pm25_measurements' AS model, 'pm25_value' AS column_name, pm25_value AS value FROM pm25_measurements
    UNION ALL SELECT 'pm25_daily', 'pm25_avg', pm25_avg FROM pm25_daily
    UNION ALL SELECT 'pm25_weather', 'pm25_avg', pm25_avg FROM pm25_weather
    UNION ALL SELECT 'flu_weather', 'wili', wili FROM flu_weather
    UNION ALL SELECT 'flu_weather', 'ili', ili FROM flu_weather
)
WHERE value < 0
