-- uses: aq_elements
SELECT payload_id, pos, location_id, fetched_at, id AS sensor_id, parameter_id, parameter_code, is_pm25,
       coalesce(
           [
               (v ->> '$') FOR v IN json_extract(record, ['$.unit', '$.parameter.preferredUnit', '$.parameter.unit'])
               IF json_type(v) = 'VARCHAR' AND (v ->> '$') != ''
           ][1],
           CASE WHEN (record -> '$.parameter_id')::VARCHAR = '2' THEN 'µg/m³' END
       ) AS unit_hint
FROM aq_elements
WHERE kind = 'sensors'
