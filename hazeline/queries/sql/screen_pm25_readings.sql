WITH converted AS (
    SELECT sensor_id, location_id, datetime_utc, value, unit,
           CASE WHEN unit IS NULL OR unit IN (chr(181) || 'g/m³', chr(956) || 'g/m³', 'ug/m3') THEN value
                WHEN unit = 'mg/m³' THEN 1000 * value END AS pm25,
           CASE WHEN sensor_id IS NULL OR location_id IS NULL OR datetime_utc IS NULL OR value IS NULL THEN 'incomplete'
                WHEN pm25 IS NULL THEN 'unknown_unit'
                WHEN pm25 < 0 THEN 'negative' END AS defect
    FROM pm25_raw
)
SELECT * EXCLUDE (defect),
       median(CASE WHEN defect IS NULL THEN pm25 END) OVER (
           PARTITION BY sensor_id, location_id, defect ORDER BY epoch_us(datetime_utc)
           RANGE BETWEEN 259200000000 PRECEDING AND 259200000000 FOLLOWING
       ) AS local_median,
       coalesce(defect, CASE WHEN round(pm25 - local_median, 6) > 200 THEN 'spike' ELSE 'ok' END) AS status
FROM converted
