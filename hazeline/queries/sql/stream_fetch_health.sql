-- uses: payload_status
SELECT feed, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'empty') AS n_empty,
       count(*) FILTER (status = 'failed') AS n_failed,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       sum(n_records)::BIGINT AS n_records
FROM payload_status
JOIN (
    SELECT 'weather' AS feed, payload_id, fetched_at FROM weather_payloads
    UNION ALL SELECT 'flu', payload_id, fetched_at FROM flu_payloads
    UNION ALL SELECT 'aq', payload_id, fetched_at FROM aq_payloads
) USING (feed, payload_id)
GROUP BY ALL
