SELECT sensor_id, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY sensor_id ORDER BY day)::INT AS run
    FROM (SELECT DISTINCT sensor_id, (datetime_utc AT TIME ZONE 'UTC')::DATE AS day FROM pm25_raw)
    WHERE sensor_id IS NOT NULL AND day IS NOT NULL
)
GROUP BY sensor_id, run
