-- uses: aq_location_rows, aq_sensor_rows, site_name_exclude
WITH sites AS (
    SELECT * FROM aq_location_rows
    QUALIFY rank() OVER (PARTITION BY box_id ORDER BY fetched_at DESC, payload_id DESC) = 1
), sensors AS (
    SELECT * FROM aq_sensor_rows
    QUALIFY rank() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, payload_id DESC) = 1
)
SELECT box_id, row_number() OVER (PARTITION BY box_id ORDER BY sites.pos, sensors.pos)::INT AS slot,
       sensor_id, location_id, location_name, latitude, longitude, unit_hint
FROM sites
SEMI JOIN site_name_exclude USING (payload_id, pos)
JOIN aq_boxes USING (box_id)
JOIN sensors USING (location_id)
WHERE is_pm25
QUALIFY slot <= 20 AND sensor_id IS NOT NULL
