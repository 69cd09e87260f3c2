WITH known AS (
    SELECT point_id, date, temp_mean FROM weather_raw WHERE temp_mean IS NOT NULL
), days AS (
    SELECT point_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM known
    GROUP BY point_id
)
SELECT d.point_id, d.date,
       CASE WHEN a.date = b.date THEN a.temp_mean
            ELSE (a.temp_mean * (b.date - d.date) + b.temp_mean * (d.date - a.date)) / (b.date - a.date)
       END AS temp_mean,
       a.date != b.date AS filled,
       greatest(b.date - a.date - 1, 0)::INT AS gap_days
FROM days d
ASOF JOIN known a ON a.point_id = d.point_id AND a.date <= d.date
ASOF JOIN known b ON b.point_id = d.point_id AND b.date >= d.date
