-- uses: winning_flu_records
SELECT * EXCLUDE (payload_id, pos, fetched_at, n_records), TIMESTAMPTZ '2027-01-06 09:00:00+00' AS inserted_at
FROM winning_flu_records
