-- uses: aq_elements, pick_timestamp
SELECT payload_id, pos, kind, sensor_id, location_id, fetched_at,
       TRY_CAST((record -> '$.value')::VARCHAR AS DOUBLE) AS value,
       [
           (v ->> '$') FOR v IN json_extract(record, ['$.unit', '$.parameter.units'])
           IF json_type(v) = 'VARCHAR' AND (v ->> '$') != ''
       ][1] AS unit,
       is_pm25, datetime_utc
FROM aq_elements JOIN pick_timestamp USING (payload_id, pos)
