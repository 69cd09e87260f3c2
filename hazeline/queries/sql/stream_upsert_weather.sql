-- uses: winning_weather_days
SELECT * FROM weather_raw ANTI JOIN winning_weather_days USING (date, point_id)
UNION ALL BY NAME
SELECT * RENAME (fetched_at AS inserted_at) FROM winning_weather_days
