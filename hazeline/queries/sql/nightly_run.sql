-- uses: ingest_weather, ingest_flu, ingest_pm25, listed_regions
WITH timed AS (
    SELECT *, (datetime_utc AT TIME ZONE 'UTC')::DATE AS day FROM ingest_pm25 WHERE datetime_utc IS NOT NULL
), site_days AS (
    SELECT count(*) AS n, count(*) FILTER (location_id IS NULL) + count(*) FILTER (mean < 0) AS failures,
           count(*) FILTER (mean IS NULL) AS without_mean
    FROM (SELECT location_id, avg(value) AS mean FROM timed GROUP BY location_id, day)
)
SELECT 'weather_raw' AS relation, 'raw' AS layer, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM weather_raw) AS rows_added, NULL::BIGINT AS failures
FROM ingest_weather
UNION ALL
SELECT 'flu_raw', 'raw', count(*), count(*) - (SELECT count(*) FROM flu_raw), NULL FROM ingest_flu
UNION ALL
SELECT 'pm25_raw', 'raw', count(*), count(*) - (SELECT count(*) FROM pm25_raw), NULL FROM ingest_pm25
UNION ALL
SELECT 'weather_daily', 'silver', count(DISTINCT date), NULL, NULL FROM ingest_weather WHERE upper(region_label) = 'CA'
UNION ALL
SELECT 'weather_weekly', 'silver', count(DISTINCT (lower(region_label), yearweek(date))), NULL, NULL FROM ingest_weather
UNION ALL
SELECT 'flu_region_semi', 'silver', count(*), NULL, NULL FROM ingest_flu WHERE lower(region) IN (FROM listed_regions)
UNION ALL
SELECT 'week_dimension', 'silver', 313, NULL, NULL
UNION ALL
SELECT 'pm25_measurements', 'silver', count(*), NULL,
       count(*) FILTER (sensor_id IS NULL) + count(*) FILTER (value IS NULL OR value < 0)
FROM timed
UNION ALL
SELECT 'pm25_daily', 'silver', n, NULL, failures + without_mean FROM site_days
UNION ALL
SELECT 'flu_weather', 'gold', count(*), NULL, count(*) FILTER (wili < 0) + count(*) FILTER (ili < 0)
FROM ingest_flu SEMI JOIN listed_regions USING (region)
UNION ALL
SELECT 'pm25_weather', 'gold', n, NULL, failures FROM site_days
