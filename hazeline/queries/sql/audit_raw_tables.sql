-- uses: winning_weather_days, winning_flu_records, aq_rename_cast
WITH staged AS (
    SELECT * FROM aq_rename_cast
    QUALIFY row_number() OVER (PARTITION BY sensor_id, location_id, datetime_utc ORDER BY row_id DESC) = 1
), compared AS (
    SELECT 'weather' AS feed, l.point_id AS entity, NULL::BIGINT AS location_id, l.date::TIMESTAMPTZ AS observed_at,
           count(s.date) AS n_stored,
           concat_ws(',', max(if(l.temp_min IS DISTINCT FROM s.temp_min, 'temp_min', NULL)),
                          max(if(l.temp_max IS DISTINCT FROM s.temp_max, 'temp_max', NULL)),
                          max(if(l.temp_mean IS DISTINCT FROM s.temp_mean, 'temp_mean', NULL))) AS names
    FROM winning_weather_days l LEFT JOIN weather_raw s USING (date, point_id)
    GROUP BY l.point_id, l.date
    UNION ALL
    SELECT 'flu', l.region, NULL, l.week_start::TIMESTAMPTZ, count(s.epiweek),
           concat_ws(',', max(if(l.wili IS DISTINCT FROM s.wili, 'wili', NULL)),
                          max(if(l.ili IS DISTINCT FROM s.ili, 'ili', NULL)),
                          max(if(l.num_ili IS DISTINCT FROM s.num_ili, 'num_ili', NULL)),
                          max(if(l.num_patients IS DISTINCT FROM s.num_patients, 'num_patients', NULL)))
    FROM winning_flu_records l LEFT JOIN flu_raw s USING (region, epiweek)
    GROUP BY l.region, l.week_start
    UNION ALL
    SELECT 'pm25', l.sensor_id::VARCHAR, l.location_id, l.datetime_utc, count(s.sensor_id),
           max(if(l.value IS DISTINCT FROM s.value, 'value', ''))
    FROM staged l LEFT JOIN pm25_raw s USING (sensor_id, location_id, datetime_utc)
    GROUP BY l.sensor_id, l.location_id, l.datetime_utc
)
SELECT feed, entity, location_id, observed_at, if(n_stored = 0, 'absent', 'differs') AS status, n_stored,
       if(n_stored = 0, NULL, names) AS changed
FROM compared
WHERE n_stored = 0 OR names != ''
