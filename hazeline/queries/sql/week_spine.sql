-- uses: resolve_ranges
SELECT *, yearweek(week_start) AS epiweek
FROM (
    SELECT request_id, entity, unnest(generate_series(start_date, end_date, INTERVAL 7 DAY))::DATE AS week_start
    FROM resolve_ranges
    WHERE feed = 'flu'
)
