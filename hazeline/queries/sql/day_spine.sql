-- uses: resolve_ranges
SELECT request_id, entity, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
FROM resolve_ranges
WHERE feed = 'weather'
