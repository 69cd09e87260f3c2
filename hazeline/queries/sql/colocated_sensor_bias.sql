-- uses: usable_readings
SELECT location_id, sensor_id, count(*) AS n_days, avg(difference) AS bias, avg(abs(difference)) AS mean_abs_diff
FROM (
    SELECT *, level - avg(level) OVER (
               PARTITION BY location_id, day
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS difference
    FROM (SELECT location_id, sensor_id, day, avg(value) AS level FROM usable_readings GROUP BY ALL)
    WHERE sensor_id IS NOT NULL
)
WHERE difference IS NOT NULL
GROUP BY ALL
