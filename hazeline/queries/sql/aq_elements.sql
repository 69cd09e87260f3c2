-- uses: ok_bodies
-- Every list element of the air-quality responses, with the fields that several kinds share.
SELECT *,
       CASE WHEN json_type(record, '$.id') LIKE '%BIGINT' THEN TRY_CAST(record ->> '$.id' AS BIGINT) END AS id,
       [
           TRY_CAST(v AS BIGINT) FOR v IN json_extract(record, ['$.parameter_id', '$.parameter.id', '$.parameterId'])
           IF json_type(v) LIKE '%BIGINT' AND TRY_CAST(v AS BIGINT) != 0
       ][1] AS parameter_id,
       [
           (v ->> '$') FOR v IN json_extract(record, ['$.parameter.code', '$.parameterCode'])
           IF json_type(v) = 'VARCHAR' AND (v ->> '$') != ''
       ][1] AS parameter_code,
       coalesce(parameter_id = 2 OR lower(parameter_code) IN ('pm25', 'pm2.5', 'pm2_5'), false) AS is_pm25
FROM (
    SELECT payload_id,
           unnest(range(json_array_length(doc, '$.results')::BIGINT))::INT AS pos,
           unnest(json_extract(doc, '$.results[*]')) AS record
    FROM ok_bodies
    WHERE feed = 'aq'
)
JOIN (SELECT * EXCLUDE (body) FROM aq_payloads) USING (payload_id)
