-- uses: usable_readings
SELECT *, count(*) OVER last_day AS n_hours, avg(pm25_hour) OVER last_day AS pm25_24h
FROM (
    SELECT location_id, date_trunc('hour', datetime_utc AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           avg(value) AS pm25_hour
    FROM usable_readings
    GROUP BY ALL
)
WINDOW last_day AS (PARTITION BY location_id ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING)
