-- uses: region_label_filter
SELECT date, region, avg(temp_mean) AS temp_mean, avg(temp_max) AS temp_max, avg(temp_min) AS temp_min
FROM region_label_filter
GROUP BY ALL
