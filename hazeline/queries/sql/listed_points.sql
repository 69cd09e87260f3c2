-- Each listed point's first entry.
SELECT point_id, region_label, lat, lon
FROM weather_points
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY entry_id) = 1
