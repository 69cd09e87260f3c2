-- uses: usable_readings, site_nearest_point
SELECT daily.*, n.point_id, temp_mean, temp_max, temp_min
FROM (
    SELECT location_id, (datetime_utc AT TIME ZONE 'America/Los_Angeles')::DATE AS local_date,
           count(*) AS n_readings, avg(value) AS pm25_avg
    FROM usable_readings
    GROUP BY ALL
) daily
LEFT JOIN site_nearest_point n USING (location_id)
LEFT JOIN weather_raw w ON w.point_id = n.point_id AND w.date = local_date
