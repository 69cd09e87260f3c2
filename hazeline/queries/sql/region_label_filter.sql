SELECT date, lower(region_label) AS region, point_id, temp_mean, temp_max, temp_min
FROM weather_raw
WHERE upper(region_label) = 'CA'
