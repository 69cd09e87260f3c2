-- uses: listed_points, listed_regions, weather_gap_ranges, flu_gap_ranges, ingest_weather, ingest_flu
WITH entities AS (
    SELECT 'weather' AS feed, point_id AS entity,
           (SELECT count(*) FROM weather_gap_ranges WHERE point_id = e.point_id) AS chunks,
           (SELECT count(*) FROM missing_days WHERE point_id = e.point_id) AS n_missing,
           (SELECT count(*) FROM ingest_weather WHERE point_id = e.point_id)
           - (SELECT count(*) FROM weather_raw WHERE point_id = e.point_id) AS rows_loaded
    FROM listed_points e
    UNION ALL
    SELECT 'flu', region,
           (SELECT count(*) FROM flu_gap_ranges WHERE region = e.region),
           (SELECT count(*) FROM missing_weeks WHERE region = e.region),
           (SELECT count(*) FROM ingest_flu WHERE region = e.region)
           - (SELECT count(*) FROM flu_raw WHERE region = e.region)
    FROM listed_regions e
)
SELECT feed, entity, sum(chunks)::BIGINT AS chunks, sum(n_missing)::BIGINT AS n_missing,
       sum(rows_loaded)::BIGINT AS rows_loaded, sum(n_missing - rows_loaded)::BIGINT AS still_missing
FROM entities
GROUP BY feed, ROLLUP (entity)
