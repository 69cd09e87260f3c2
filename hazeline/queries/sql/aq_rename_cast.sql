SELECT row_id, sensorid AS sensor_id, locationid AS location_id, locationname AS location_name,
       lat AS latitude, lon AS longitude, value, unit,
       CASE WHEN regexp_full_match(datetimeutc, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
            THEN TRY_CAST(datetimeutc AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(datetimeutc, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(datetimeutc AS TIMESTAMPTZ) END AS datetime_utc
FROM pm25_staging
WHERE datetime_utc IS NOT NULL
