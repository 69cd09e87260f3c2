-- Every response's body as JSON if it is an object, and the path of its list.
SELECT feed, payload_id, list_path, body IS NULL AS no_body,
       CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
FROM (
    SELECT 'weather' AS feed, payload_id, body, '$.daily.time' AS list_path FROM weather_payloads
    UNION ALL SELECT 'flu', payload_id, body, '$.epidata' FROM flu_payloads
    UNION ALL SELECT 'aq', payload_id, body, '$.results' FROM aq_payloads
)
