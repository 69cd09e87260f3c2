-- uses: pm25_nearest_weather
SELECT location_id, count(*) AS n_days,
       regr_slope(pm25_avg, temp_mean) AS slope, regr_intercept(pm25_avg, temp_mean) AS intercept,
       CASE WHEN max(pm25_avg) - min(pm25_avg) > 1e-11 THEN regr_r2(pm25_avg, temp_mean) END AS r_squared
FROM pm25_nearest_weather
WHERE temp_mean IS NOT NULL
GROUP BY location_id
HAVING n_days >= 3 AND count(DISTINCT temp_mean) >= 2
