-- uses: title_cased_names
SELECT (datetime_utc AT TIME ZONE 'UTC')::DATE AS measurement_date, location_id,
       arg_min(title, name) AS location_name, min(latitude) AS latitude, min(longitude) AS longitude,
       avg(value) AS pm25_avg, max(value) AS pm25_max, min(value) AS pm25_min, min(unit) AS unit
FROM pm25_raw r LEFT JOIN title_cased_names ON name = r.location_name
WHERE datetime_utc IS NOT NULL
GROUP BY ALL
