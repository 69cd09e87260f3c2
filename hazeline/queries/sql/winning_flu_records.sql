-- uses: flu_payload_rows
SELECT *, count(*) OVER (PARTITION BY region, epiweek) AS n_records
FROM flu_payload_rows
QUALIFY row_number() OVER (
    PARTITION BY region, epiweek ORDER BY release_date DESC NULLS FIRST, fetched_at DESC, payload_id DESC, pos DESC
) = 1
