-- uses: aq_elements
SELECT payload_id, pos, box_id, fetched_at, id AS location_id,
       CASE WHEN NOT json_exists(record, '$.name') THEN ''
            WHEN json_type(record, '$.name') = 'VARCHAR' THEN record ->> '$.name' END AS location_name,
       TRY_CAST((record -> '$.coordinates.latitude')::VARCHAR AS DOUBLE) AS latitude,
       TRY_CAST((record -> '$.coordinates.longitude')::VARCHAR AS DOUBLE) AS longitude
FROM aq_elements
WHERE kind = 'locations'
