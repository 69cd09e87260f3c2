SELECT sensor_id, datetime_utc AS last_seen,
       lead(datetime_utc) OVER (PARTITION BY sensor_id ORDER BY datetime_utc) AS next_seen,
       (epoch_us(coalesce(next_seen, TIMESTAMPTZ '2027-01-06 09:00:00+00')) - epoch_us(last_seen))
       / 3.6e9 AS silent_hours
FROM (
    SELECT DISTINCT sensor_id, datetime_utc
    FROM pm25_raw
    WHERE sensor_id IS NOT NULL AND datetime_utc <= TIMESTAMPTZ '2027-01-06 09:00:00+00'
)
QUALIFY silent_hours > 48
