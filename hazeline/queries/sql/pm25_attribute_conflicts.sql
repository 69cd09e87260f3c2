SELECT (datetime_utc AT TIME ZONE 'UTC')::DATE AS measurement_date, location_id,
       count(DISTINCT location_name) AS n_names,
       count(DISTINCT (latitude, longitude)) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS n_positions,
       count(DISTINCT unit) AS n_units
FROM pm25_raw
WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL
GROUP BY ALL
HAVING greatest(n_names, n_positions, n_units) > 1
