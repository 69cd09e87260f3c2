-- uses: aq_measurement_rows, pm25_sensor_filter
WITH placed AS (
    SELECT DISTINCT sensor_id, location_id FROM pm25_sensor_filter
    WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL
), own AS (
    SELECT sensor_id, tier, value, unit, datetime_utc
    FROM aq_measurement_rows
    JOIN (VALUES (1, 720), (2, 3650 * 24)) AS tiers(tier, hours)
      ON datetime_utc >= TIMESTAMPTZ '2027-01-06 09:00:00+00' - to_hours(hours)
    WHERE kind = 'measurements' AND datetime_utc <= TIMESTAMPTZ '2027-01-06 09:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, tier ORDER BY datetime_utc DESC, fetched_at DESC, payload_id DESC, pos
    ) = 1
), of_site AS (
    SELECT location_id, 3 AS tier, value, unit, datetime_utc
    FROM aq_measurement_rows
    WHERE kind = 'location_latest' AND pos = 0
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, payload_id DESC) = 1 AND is_pm25
)
SELECT sensor_id, location_id, tier, value, unit, datetime_utc
FROM (FROM placed JOIN own USING (sensor_id) UNION ALL BY NAME FROM placed JOIN of_site USING (location_id))
WHERE value IS NOT NULL AND datetime_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, location_id ORDER BY tier) = 1
