-- uses: day_spine
SELECT request_id, min(date) AS window_start, max(date) AS window_end, entity
FROM day_spine
GROUP BY request_id, entity, date_trunc('month', date)
