-- uses: aq_measurement_rows
SELECT sensor_id, value, unit, datetime_utc
FROM aq_measurement_rows
WHERE kind = 'measurements' AND sensor_id IS NOT NULL
  AND datetime_utc BETWEEN TIMESTAMPTZ '2026-12-07 09:00:00+00' AND TIMESTAMPTZ '2027-01-06 09:00:00+00'
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY datetime_utc DESC, fetched_at DESC, payload_id DESC, pos) = 1
