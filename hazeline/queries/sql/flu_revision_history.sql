-- uses: flu_payload_rows
SELECT region, epiweek, release_date, (row_number() OVER releases)::INT AS version,
       lead(release_date) OVER releases AS valid_to, wili, num_ili, wili - lag(wili) OVER releases AS wili_change
FROM (
    SELECT DISTINCT ON (region, epiweek, release_date) *
    FROM flu_payload_rows
    WHERE release_date IS NOT NULL
    ORDER BY fetched_at DESC, payload_id DESC, pos DESC
)
WINDOW releases AS (PARTITION BY region, epiweek ORDER BY release_date)
