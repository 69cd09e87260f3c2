-- uses: day_spine, week_spine, winning_weather_days, winning_flu_records
WITH steps AS (
    SELECT request_id, w.date IS NOT NULL AS is_stored, l.date IS NOT NULL AS is_landed
    FROM day_spine d
    LEFT JOIN weather_raw w ON w.point_id = d.entity AND w.date = d.date
    LEFT JOIN winning_weather_days l ON l.point_id = d.entity AND l.date = d.date
    UNION ALL
    SELECT request_id, f.epiweek IS NOT NULL, l.epiweek IS NOT NULL
    FROM week_spine s
    LEFT JOIN flu_raw f ON f.region = s.entity AND f.epiweek = s.epiweek
    LEFT JOIN winning_flu_records l ON l.region = s.entity AND l.epiweek = s.epiweek
), figures AS (
    SELECT request_id, count(*) AS n_expected, count(*) FILTER (is_stored) AS n_stored,
           count(*) FILTER (is_landed AND NOT is_stored) AS n_loaded,
           count(*) FILTER (NOT is_landed AND NOT is_stored) AS still_missing
    FROM steps
    GROUP BY ALL
)
SELECT * EXCLUDE (start_date, end_date)
FROM resolve_ranges LEFT JOIN figures USING (request_id)
WHERE feed IN ('weather', 'flu')
