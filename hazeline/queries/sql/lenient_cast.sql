-- uses: ok_bodies, iso_weeks
WITH elements AS (
    SELECT payload_id,
           unnest(range(json_array_length(doc, '$.epidata')::BIGINT))::INT AS pos,
           unnest(json_extract(doc, '$.epidata[*]')) AS record
    FROM ok_bodies
    WHERE feed = 'flu'
), fields AS (
    SELECT payload_id, pos, record ->> '$.release_date' AS released,
           [
               CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
               FOR text IN json_extract_string(record, ['$.epiweek', '$.wili', '$.ili', '$.num_ili', '$.num_patients'])
           ] AS numbers,
           [CASE WHEN n = floor(n) THEN TRY_CAST(n AS BIGINT) END FOR n IN numbers] AS wholes
    FROM elements
)
SELECT payload_id, pos, region, wholes[1] AS epiweek, week_start,
       numbers[2] AS wili, numbers[3] AS ili, wholes[4] AS num_ili, wholes[5] AS num_patients,
       CASE WHEN regexp_full_match(released, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
            THEN TRY_CAST(released AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(released, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(released AS TIMESTAMPTZ) END AS release_date,
       source_url, chunk_start, chunk_end, fetched_at
FROM fields
JOIN flu_payloads USING (payload_id)
LEFT JOIN iso_weeks ON iso_weeks.epiweek = wholes[1]
