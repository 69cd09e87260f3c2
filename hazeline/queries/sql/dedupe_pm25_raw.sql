SELECT *, count(*) OVER (PARTITION BY sensor_id, location_id, datetime_utc) AS n_copies
FROM pm25_raw
WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL AND datetime_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, location_id, datetime_utc
    ORDER BY value DESC NULLS LAST, unit DESC NULLS LAST, location_name DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST
) = 1
