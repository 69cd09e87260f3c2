-- uses: missing_weeks
WITH runs AS (
    SELECT *, week_start - 7 * row_number() OVER (PARTITION BY region ORDER BY epiweek)::INT AS run FROM missing_weeks
)
SELECT region, min(epiweek) AS chunk_start, max(epiweek) AS chunk_end, count(*) AS n_weeks
FROM (SELECT *, (row_number() OVER (PARTITION BY region, run ORDER BY epiweek) - 1) // 26 AS chunk FROM runs)
GROUP BY region, run, chunk
