-- uses: winning_weather_days, missing_days
SELECT * FROM weather_raw
UNION ALL BY NAME
SELECT * EXCLUDE (fetched_at), TIMESTAMPTZ '2027-01-06 09:00:00+00' AS inserted_at
FROM winning_weather_days SEMI JOIN missing_days USING (date, point_id)
