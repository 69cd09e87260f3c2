SELECT sensor_id, location_id, datetime_utc, value, unit
FROM pm25_raw
WHERE sensor_id IS NOT NULL AND datetime_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id
    ORDER BY datetime_utc DESC, value DESC NULLS LAST, location_id DESC NULLS LAST, unit DESC NULLS LAST
) = 1
