SELECT row_number() OVER (
           ORDER BY datetime_utc DESC NULLS LAST, sensor_id NULLS LAST, location_id NULLS LAST, value NULLS LAST
       ) AS row_no,
       datetime_utc, sensor_id, location_id, value
FROM pm25_raw
