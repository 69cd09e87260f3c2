SELECT region, min(epiweek) AS chunk_start, max(epiweek) AS chunk_end, count(*) AS n_weeks
FROM (SELECT *, week_start - 7 * row_number() OVER (PARTITION BY region ORDER BY epiweek)::INT AS run FROM flu_raw)
GROUP BY region, run
