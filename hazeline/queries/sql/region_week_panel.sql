-- uses: flu_weather, site_day_levels, site_nearest_point
SELECT region, epiweek, week_start, wili, temp_mean_epiwk,
       avg(level) AS pm25_avg, count(DISTINCT location_id) AS n_sites, count(level) AS n_site_days
FROM flu_weather
LEFT JOIN (
    SELECT region, yearweek(day) AS epiweek, location_id, level
    FROM site_day_levels JOIN site_nearest_point USING (location_id)
) USING (region, epiweek)
GROUP BY ALL
