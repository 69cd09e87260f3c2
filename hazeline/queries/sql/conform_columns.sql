-- uses: flu_payload_rows
SELECT * EXCLUDE (payload_id, pos, fetched_at), NULL::TIMESTAMPTZ AS inserted_at FROM flu_payload_rows
