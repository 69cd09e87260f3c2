-- uses: day_spine, week_spine
SELECT request_id, feed, entity, count(*) AS n_expected, count(day) AS n_stored,
       min(day) AS first_stored, max(day) AS last_stored
FROM (
    SELECT request_id, 'weather' AS feed, entity, w.date AS day
    FROM day_spine d LEFT JOIN weather_raw w ON w.point_id = d.entity AND w.date = d.date
    UNION ALL
    SELECT request_id, 'flu', entity, f.week_start
    FROM week_spine s LEFT JOIN flu_raw f ON f.region = s.entity AND f.week_start = s.week_start
)
GROUP BY ALL
