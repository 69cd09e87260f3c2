SELECT lower(region_label) AS region, yearweek(date) AS epiweek,
       avg(temp_mean) AS temp_mean_epiwk, avg(temp_max) AS temp_max_epiwk, avg(temp_min) AS temp_min_epiwk
FROM weather_raw
GROUP BY ALL
