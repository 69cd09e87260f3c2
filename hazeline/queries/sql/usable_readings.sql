-- The readings with a site, a time and a value of 0 or more.
SELECT *, (datetime_utc AT TIME ZONE 'UTC')::DATE AS day
FROM pm25_raw
WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL AND value >= 0
