-- uses: usable_readings
SELECT location_id, day, avg(value) AS level FROM usable_readings GROUP BY ALL
