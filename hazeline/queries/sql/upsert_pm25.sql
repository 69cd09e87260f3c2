-- uses: aq_rename_cast
WITH batch AS (
    SELECT * EXCLUDE (row_id)
    FROM aq_rename_cast
    QUALIFY row_number() OVER (PARTITION BY sensor_id, location_id, datetime_utc ORDER BY row_id DESC) = 1
)
SELECT * FROM pm25_raw ANTI JOIN batch USING (sensor_id, location_id, datetime_utc)
UNION ALL
SELECT batch.* FROM batch LEFT JOIN pm25_raw USING (sensor_id, location_id, datetime_utc)
