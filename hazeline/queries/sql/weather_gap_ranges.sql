-- uses: missing_days
SELECT point_id, min(date) AS chunk_start, max(date) AS chunk_end, count(*) AS n_days
FROM (SELECT *, date - row_number() OVER (PARTITION BY point_id ORDER BY date)::INT AS run FROM missing_days)
GROUP BY point_id, run, date_trunc('month', date)
