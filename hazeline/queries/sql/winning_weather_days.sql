-- uses: weather_payload_rows
SELECT * EXCLUDE (payload_id, pos)
FROM weather_payload_rows
QUALIFY row_number() OVER (PARTITION BY date, point_id ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
