-- uses: weather_gap_ranges, flu_gap_ranges, payload_status, iso_weeks
SELECT 'weather' AS feed, g.point_id AS entity, g.chunk_start AS range_start, g.chunk_end AS range_end,
       count(p.payload_id) AS attempts
FROM weather_gap_ranges g
LEFT JOIN weather_payloads p
  ON p.point_id = g.point_id AND p.chunk_start <= g.chunk_start AND p.chunk_end >= g.chunk_end
LEFT JOIN payload_status s ON s.feed = 'weather' AND s.payload_id = p.payload_id
GROUP BY ALL
HAVING count(*) FILTER (status IN ('ok', 'empty')) = 0
UNION ALL
SELECT 'flu', g.region, first_week.week_start, last_week.week_start, count(p.payload_id)
FROM flu_gap_ranges g
JOIN iso_weeks first_week ON first_week.epiweek = g.chunk_start
JOIN iso_weeks last_week ON last_week.epiweek = g.chunk_end
LEFT JOIN flu_payloads p ON p.region = g.region AND p.chunk_start <= g.chunk_start AND p.chunk_end >= g.chunk_end
LEFT JOIN payload_status s ON s.feed = 'flu' AND s.payload_id = p.payload_id
GROUP BY ALL
HAVING count(*) FILTER (status IN ('ok', 'empty')) = 0
