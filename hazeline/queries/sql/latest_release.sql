-- uses: winning_flu_records
SELECT region, epiweek, week_start, wili, ili, num_ili, num_patients, release_date, payload_id, n_records
FROM winning_flu_records
