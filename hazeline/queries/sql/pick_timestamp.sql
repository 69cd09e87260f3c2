-- uses: aq_elements
SELECT payload_id, pos,
       [
           (v ->> '$') FOR v IN json_extract(record, [
               '$.datetime.utc', '$.datetime.UTC', '$.datetime',
               '$.period.datetimeTo.utc', '$.period.datetimeTo.UTC',
               '$.period.datetimeFrom.utc', '$.period.datetimeFrom.UTC',
               '$.datetime_utc', '$.date_utc', '$.observed_at', '$.observedAt', '$.lastUpdated', '$.last_updated',
               '$.time', '$.timestamp', '$.date.utc', '$.date.UTC', '$.date.iso', '$.period.to', '$.period.end'
           ])
           IF json_type(v) = 'VARCHAR' AND (v ->> '$') != ''
       ][1] AS time_text,
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
            THEN TRY_CAST(time_text AS TIMESTAMP) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN TRY_CAST(time_text AS TIMESTAMPTZ) END AS datetime_utc
FROM aq_elements
WHERE kind IN ('measurements', 'location_latest')
