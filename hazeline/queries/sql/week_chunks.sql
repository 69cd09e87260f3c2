-- uses: week_spine
SELECT request_id, min(epiweek) AS chunk_start, max(epiweek) AS chunk_end, count(*) AS n_weeks, entity
FROM (
    SELECT week_spine.*,
           (row_number() OVER (PARTITION BY request_id ORDER BY epiweek) - 1) // coalesce(max_weeks, 26) AS chunk
    FROM week_spine JOIN backfill_requests USING (request_id)
    WHERE coalesce(max_weeks, 26) > 0
)
GROUP BY request_id, entity, chunk
