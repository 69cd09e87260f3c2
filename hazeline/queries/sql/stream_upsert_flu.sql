-- uses: winning_flu_records
SELECT * FROM flu_raw ANTI JOIN winning_flu_records USING (region, epiweek)
UNION ALL BY NAME
SELECT * EXCLUDE (payload_id, pos, n_records) RENAME (fetched_at AS inserted_at) FROM winning_flu_records
