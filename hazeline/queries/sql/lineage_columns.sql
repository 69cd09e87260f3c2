-- uses: weather_payload_rows
SELECT payload_id, pos, date, point_id, source_url, chunk_start, chunk_end,
       TIMESTAMPTZ '2027-01-06 09:00:00+00' AS inserted_at
FROM weather_payload_rows
