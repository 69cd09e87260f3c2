-- uses: title_cased_names
SELECT sensor_id, location_id, title AS location_name, latitude, longitude, value AS pm25_value, unit, datetime_utc,
       (datetime_utc AT TIME ZONE 'UTC')::DATE AS measurement_date
FROM pm25_raw r LEFT JOIN title_cased_names ON name = r.location_name
WHERE datetime_utc IS NOT NULL
