-- uses: response_bodies
SELECT feed, payload_id,
       CASE WHEN no_body THEN 'failed'
            WHEN doc IS NULL THEN 'malformed'
            WHEN feed = 'flu' AND TRY_CAST((doc -> '$.result')::VARCHAR AS DOUBLE) IS DISTINCT FROM 1 THEN 'failed'
            WHEN coalesce(json_type(doc, list_path), 'NULL') = 'NULL' THEN 'empty'
            WHEN json_type(doc, list_path) != 'ARRAY' THEN 'malformed'
            WHEN json_array_length(doc, list_path) = 0 THEN 'empty'
            WHEN feed = 'weather' AND list_bool_or([
                day IS NULL OR strftime(TRY_CAST(day AS DATE), '%Y-%m-%d') IS DISTINCT FROM day
                FOR day IN json_extract_string(doc, '$.daily.time[*]')
            ]) THEN 'malformed'
            WHEN feed = 'weather' AND list_bool_or([
                coalesce(json_type(metric), 'NULL') != 'NULL'
                AND json_array_length(metric) != json_array_length(doc, list_path)
                FOR metric IN json_extract(
                    doc, ['$.daily.temperature_2m_max', '$.daily.temperature_2m_min', '$.daily.temperature_2m_mean']
                )
            ]) THEN 'malformed'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN json_array_length(doc, list_path)::BIGINT ELSE 0 END AS n_records
FROM response_bodies
