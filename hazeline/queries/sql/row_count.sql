SELECT 'weather_raw' AS table_name, count(*) AS row_count FROM weather_raw
UNION ALL SELECT 'flu_raw', count(*) FROM flu_raw
UNION ALL SELECT 'pm25_raw', count(*) FROM pm25_raw
