-- Each site's last reported position on the globe.
SELECT location_id, latitude, longitude
FROM pm25_raw
WHERE location_id IS NOT NULL AND datetime_utc IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY datetime_utc DESC, latitude DESC, longitude DESC) = 1
