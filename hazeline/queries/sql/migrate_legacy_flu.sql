-- uses: iso_weeks
SELECT region, epiweek, week_start, wili, ili, num_ili, num_patients,
       l.release_date::TIMESTAMP AT TIME ZONE 'UTC' AS release_date,
       source_url, NULL::BIGINT AS chunk_start, NULL::BIGINT AS chunk_end, inserted_at
FROM flu_legacy l JOIN iso_weeks USING (epiweek)
QUALIFY row_number() OVER (
    PARTITION BY region, epiweek
    ORDER BY l.release_date DESC NULLS FIRST, inserted_at DESC, issue DESC NULLS FIRST, wili DESC NULLS FIRST,
             ili DESC NULLS FIRST, num_ili DESC NULLS FIRST, num_patients DESC NULLS FIRST, source_url DESC NULLS FIRST
) = 1
