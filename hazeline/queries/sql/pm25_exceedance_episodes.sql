-- uses: site_day_levels
SELECT location_id, min(day) AS start_date, max(day) AS end_date, count(*) AS n_days,
       max(level) AS peak_level, avg(level) AS mean_level
FROM (
    SELECT *, day - row_number() OVER (PARTITION BY location_id ORDER BY day)::INT AS run
    FROM site_day_levels
    WHERE round(level, 6) > 35
)
GROUP BY location_id, run
