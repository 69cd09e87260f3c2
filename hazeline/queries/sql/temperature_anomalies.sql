SELECT point_id, date, temp_mean, normal, temp_mean - normal AS anomaly, anomaly / spread AS z_score
FROM (SELECT *, month(date) AS month FROM weather_raw WHERE temp_mean IS NOT NULL)
JOIN (
    SELECT point_id, month(date) AS month, avg(temp_mean) AS normal,
           CASE WHEN min(temp_mean) < max(temp_mean) THEN stddev_samp(temp_mean) END AS spread
    FROM weather_raw
    GROUP BY point_id, month
) USING (point_id, month)
