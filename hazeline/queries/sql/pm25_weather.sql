-- uses: pm25_daily, weather_daily
SELECT * EXCLUDE (date, region) FROM pm25_daily LEFT JOIN weather_daily ON date = measurement_date
