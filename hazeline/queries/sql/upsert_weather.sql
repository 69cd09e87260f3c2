-- uses: winning_weather_days
SELECT * FROM weather_raw ANTI JOIN winning_weather_days USING (date, point_id)
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at), TIMESTAMPTZ '2027-01-06 09:00:00+00' AS inserted_at FROM winning_weather_days
