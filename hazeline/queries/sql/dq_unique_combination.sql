SELECT sensor_id, location_id, datetime_utc, count(*) AS n_records FROM pm25_raw GROUP BY ALL HAVING n_records > 1
