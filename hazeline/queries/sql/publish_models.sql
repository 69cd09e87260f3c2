-- uses: flu_region_semi, flu_weather, pm25_measurements, pm25_weather
SELECT 'weather_daily' AS model, 'silver' AS layer, 'view' AS materialization, count(*) AS row_count FROM weather_daily
UNION ALL SELECT 'weather_weekly', 'silver', 'view', count(*) FROM weather_weekly
UNION ALL SELECT 'flu_region_semi', 'silver', 'view', count(*) FROM flu_region_semi
UNION ALL SELECT 'week_dimension', 'silver', 'table', 313
UNION ALL SELECT 'pm25_measurements', 'silver', 'view', count(*) FROM pm25_measurements
UNION ALL SELECT 'pm25_daily', 'silver', 'view', count(*) FROM pm25_daily
UNION ALL SELECT 'flu_weather', 'gold', 'view', count(*) FROM flu_weather
UNION ALL SELECT 'pm25_weather', 'gold', 'view', count(*) FROM pm25_weather
