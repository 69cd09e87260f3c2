-- uses: weather_daily
SELECT * EXCLUDE (date, region)
FROM (
    SELECT (datetime_utc AT TIME ZONE 'UTC')::DATE AS measurement_date, location_id, count(value) AS n_values,
           avg(value) AS pm25_avg, max(value) AS pm25_max, min(value) AS pm25_min
    FROM pm25_raw
    WHERE datetime_utc IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN weather_daily ON date = measurement_date
