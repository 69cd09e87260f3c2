-- uses: ok_bodies, listed_points
-- As JSON text, a string keeps its quotes and so doesn't cast to a number.
SELECT payload_id, pos::INT AS pos, day::DATE AS date, point_id, region_label, lat, lon,
       TRY_CAST(low::VARCHAR AS DOUBLE) AS temp_min,
       TRY_CAST(high::VARCHAR AS DOUBLE) AS temp_max,
       TRY_CAST(mean::VARCHAR AS DOUBLE) AS temp_mean,
       source_url, chunk_start, chunk_end, fetched_at
FROM (
    SELECT payload_id,
           unnest(range(json_array_length(doc, '$.daily.time')::BIGINT)) AS pos,
           unnest(json_extract_string(doc, '$.daily.time[*]')) AS day,
           unnest(json_extract(doc, '$.daily.temperature_2m_min[*]')) AS low,
           unnest(json_extract(doc, '$.daily.temperature_2m_max[*]')) AS high,
           unnest(json_extract(doc, '$.daily.temperature_2m_mean[*]')) AS mean
    FROM ok_bodies
    WHERE feed = 'weather'
)
JOIN weather_payloads USING (payload_id)
JOIN listed_points USING (point_id)
